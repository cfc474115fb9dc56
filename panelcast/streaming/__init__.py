"""Structured Streaming jobs over the delivered volume feed."""
