"""Structured Streaming monitors of the claims feed."""
