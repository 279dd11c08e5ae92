"""Structured Streaming jobs: keyed profile state, capped histories, the
enrich-and-trigger pipeline and sliding-window metrics."""
