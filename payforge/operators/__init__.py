"""Reusable DataFrame operators: profiling, cleaning, de-duplication, numbering, joins, merges."""
