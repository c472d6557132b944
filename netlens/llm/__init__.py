"""Operators for preparing text corpora: extraction, filtering, deduplication and encoding."""
