"""Reusable plan fragments: load-log deduplication and distributed ranking."""
