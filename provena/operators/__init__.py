"""Reusable DataFrame operators: deduplication, change-data capture, joins, aggregates, diffs."""
