"""Structured Streaming jobs over landing transaction records."""
