"""Structured Streaming jobs that read the topic."""
