"""Exact, near-duplicate and passage-level deduplication."""
