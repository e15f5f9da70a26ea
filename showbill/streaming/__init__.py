"""Structured Streaming jobs. Each takes any streaming DataFrame and returns the started query."""
