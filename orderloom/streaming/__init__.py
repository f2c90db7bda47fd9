"""Structured Streaming jobs that incrementally update extracts, features and the order dataset."""
