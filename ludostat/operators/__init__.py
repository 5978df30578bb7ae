"""Reusable DataFrame operators: numbering, checked joins, checks and profiles."""
