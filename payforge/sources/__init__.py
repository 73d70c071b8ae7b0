"""Readers for landed tables and CSV files, and the warehouse table sink."""
