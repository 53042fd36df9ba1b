"""Reusable DataFrame steps: joins, deduplication, checks, merges, nesting."""
