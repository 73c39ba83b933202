"""Structured Streaming jobs over the service's tables."""
