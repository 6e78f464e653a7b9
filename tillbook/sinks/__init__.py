"""Sinks that write results as CSV, Parquet and catalog tables."""
