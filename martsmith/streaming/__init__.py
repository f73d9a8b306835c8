"""Structured Streaming versions of the batch loads, built from the same transformations."""
