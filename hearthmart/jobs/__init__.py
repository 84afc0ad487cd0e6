"""End-to-end jobs: from source tables or raw files to snapshots, a bucket and a warehouse."""
