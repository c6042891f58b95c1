"""Incremental maintenance of peak tables and delivery monitors as run files land."""
