"""Runtime utilities for Spark jobs: shared scratch space, size limits, file metadata and concurrency."""
