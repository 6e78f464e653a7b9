"""Approximate aggregations using fixed-size sketches, for logs where exact results shuffle too much data."""
