"""Reusable Column expressions: percentages, durations and ticket classes."""
