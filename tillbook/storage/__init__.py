"""Shared storage: paths, intermediate results and tables that are updated in place."""
