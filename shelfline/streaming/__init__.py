"""Structured Streaming jobs over arriving captures."""
