"""Column expressions: vectors, validation rules, fingerprints, text features and matrix kernels."""
