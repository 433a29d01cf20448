"""Structured Streaming jobs of the catalog."""
