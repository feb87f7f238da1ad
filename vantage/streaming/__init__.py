"""Incremental ingestion of the feeds: on-time claim counts, exact-repeat removal and cancellation upserts."""
