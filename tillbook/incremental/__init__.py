"""Stored tables and reports that are updated incrementally from new uploads without reprocessing history."""
