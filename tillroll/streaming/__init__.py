"""Incremental and streaming jobs: exporting the sales collection to the
comma-separated raw zone exactly once, and keeping running totals, current
state and daily revenue up to date from the stream of captures."""
