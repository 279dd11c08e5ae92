"""Column-level functions: JSON property access, predicates and formula functions."""
