"""Reusable DataFrame operators: deduplication, history, range lookups, loads."""
