"""Idempotent Parquet output that gives at-least-once micro-batches exactly-once semantics."""
