"""Sources: reading the stored tables and decoding raw ingest input."""
