"""Structured Streaming jobs over arriving feed files and report/command streams."""
