"""Reusable DataFrame operators: anti joins, gates, change folding, profiling, ranking."""
