"""Reusable DataFrame operators: dedup, key checks, merges, standings, reports."""
