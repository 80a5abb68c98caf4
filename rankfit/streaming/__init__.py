"""Structured Streaming jobs over arriving flight records and CSV files."""
