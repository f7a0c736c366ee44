"""Structured Streaming jobs over landed trip-line files."""
