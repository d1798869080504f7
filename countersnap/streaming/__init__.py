"""Structured Streaming jobs over landed files and saved responses."""
