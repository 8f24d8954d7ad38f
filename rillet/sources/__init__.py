"""Data sources: tables with explicit schemas, streams over those tables, and labeled text lines."""
