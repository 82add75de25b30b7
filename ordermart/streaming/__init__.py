"""Structured Streaming jobs: running counters over arriving order rows,
per-day totals that accept late rows, review-id de-duplication and the
exactly-once landing ingest.  Each keeps progress and state in a checkpoint
folder, so a restart after a stop neither loses nor repeats rows."""
