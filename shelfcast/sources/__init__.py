"""Declared table schemas, readers and landing writers."""
