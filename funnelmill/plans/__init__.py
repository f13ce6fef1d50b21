"""Multi-table jobs: the scheduled daily run, backfills, catch-ups, restatements and setup."""
