"""Reusable DataFrame operators: deduplication, key checks, upsert, cleaning, diffs."""
