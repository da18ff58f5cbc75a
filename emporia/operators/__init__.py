"""Reusable DataFrame operators: deduplication, sessionization, ranking, positions, clustering."""
