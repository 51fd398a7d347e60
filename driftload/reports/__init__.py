"""Read-only reports on feeds, deduplication, schema drift and the archive."""
