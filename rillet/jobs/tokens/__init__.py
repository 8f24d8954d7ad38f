"""Jobs that count tokens per label and query those counts."""
