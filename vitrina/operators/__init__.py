"""Reusable DataFrame operators: ranking, lookups, table changes, foreign keys and hierarchies."""
