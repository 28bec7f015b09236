"""Structured Streaming loads of newly landed fact files."""
