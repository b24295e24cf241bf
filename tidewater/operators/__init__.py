"""Reusable table operators: deduplication, CDC merges, quality rules, schema handling, layout."""
