"""Structured Streaming jobs over the lake's tables as they arrive."""
