"""Jobs that ingest, validate, preprocess and monitor model input data."""
