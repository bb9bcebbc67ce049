"""Structured Streaming jobs. Each has its own checkpoint and can be safely stopped at any time."""
