"""Readers and writers for raw inputs and stored tables."""
