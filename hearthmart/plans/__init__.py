"""The housing tables: each source rolled up to ZIP and year, the fact table and the ZIP dimension."""

ZIP_YEAR = ["zip", "year"]
