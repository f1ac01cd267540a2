"""Structured Streaming jobs over logs that keep arriving."""
