"""Structured Streaming jobs over incoming order and request files."""
