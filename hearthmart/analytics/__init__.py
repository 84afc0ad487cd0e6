"""Market reports over the cleaned sources and the fact table."""
