"""Fault-tolerant trainers, scorers and sinks for micro-batch streams."""
