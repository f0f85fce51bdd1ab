"""Structured Streaming jobs over the mobility report."""
