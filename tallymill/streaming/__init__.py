"""Structured Streaming jobs that incrementally update tables as data arrives."""
