"""Readers and writers: export tables, the CSV hand-off, CSV drops and stored tables."""
