"""Synthetic tables of any size, for trial runs and load tests."""
