"""Readers for the source tables and for the raw files that publishers deliver."""
