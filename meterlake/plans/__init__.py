"""End-to-end jobs: monthly runs, backfills, resuming runs, and ingesting late-arriving files."""
