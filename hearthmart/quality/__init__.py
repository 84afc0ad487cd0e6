"""Data quality audits for rows that the pipeline drops, double-counts or cannot join."""
