"""Structured Streaming jobs that incrementally update reports and tables.

Rows arrive days late and some timestamps are off by years, so a single outlier would advance a
watermark past all valid data. These jobs therefore use no watermarks and never drop late rows.
"""
