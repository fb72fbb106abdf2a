"""Structured Streaming jobs: requests encoded and scored as they arrive."""
