"""Data quality checks for invalid, duplicate, misspelled, late, missing or restated input data."""
