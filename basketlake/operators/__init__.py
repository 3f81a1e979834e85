"""Reusable DataFrame operators: landing reduction, ordered deduplication, nesting."""
