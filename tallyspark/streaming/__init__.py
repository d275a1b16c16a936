"""Structured Streaming jobs over a watched folder of count-report text files."""
