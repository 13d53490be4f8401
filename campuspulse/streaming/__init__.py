"""Structured Streaming jobs over the raw sensor records."""
