"""Continuous ingest of payroll files as they land (Structured Streaming)."""
