"""Incremental updates to published tables from change feeds, with cost proportional to the size of the change."""
