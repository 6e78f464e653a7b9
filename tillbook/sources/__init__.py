"""Readers for the typed history tables, the CSV upload log and folders of CSV files."""
