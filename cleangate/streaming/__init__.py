"""Structured Streaming jobs over arriving employee records and landed files."""
