"""Reusable DataFrame operators: survivor dedup, keyed upsert, ranking, graph iterations."""
