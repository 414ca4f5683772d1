"""Structured Streaming jobs over the record feeds."""
