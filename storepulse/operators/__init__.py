"""Reusable DataFrame operators: ordered scans, skew splitting, as-of lookups."""
