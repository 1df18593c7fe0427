"""Structured Streaming jobs over arriving admissions feed files."""
