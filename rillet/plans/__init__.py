"""Scalable query patterns: size checks, skew-resistant joins and vector aggregations."""
