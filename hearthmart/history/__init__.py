"""Change tracking across runs: snapshot diffs, version history and incremental updates."""
