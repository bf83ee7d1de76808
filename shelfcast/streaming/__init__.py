"""Structured Streaming variants of the store-day roll-up and of the per-file checks."""
