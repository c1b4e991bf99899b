"""Structured Streaming jobs over the destination's request log."""
