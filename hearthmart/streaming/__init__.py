"""Structured Streaming jobs that incrementally update stored tables.

Publishers' revisions can arrive more than a year late, so the jobs use no watermarks and never drop late data.
State is kept per ZIP and period, never per row.
"""
