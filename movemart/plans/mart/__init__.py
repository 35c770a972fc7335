"""Build, publish, refresh and backfill the order mart."""
