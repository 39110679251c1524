"""Structured Streaming versions of the merges and measures."""
