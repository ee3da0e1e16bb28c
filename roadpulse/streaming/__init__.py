"""Structured Streaming jobs over the passage feed."""
