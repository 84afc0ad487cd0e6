"""Table sinks. Every write is atomic and safe to retry."""
