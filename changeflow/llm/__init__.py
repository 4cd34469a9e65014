"""Operators that prepare a text corpus for training: fingerprints, deduplication, scans, scoring and packing."""
