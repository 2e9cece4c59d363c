"""Streaming variants of the raw checks, daily volume, current tickets and CSV ingest."""
