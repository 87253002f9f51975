"""Exactly-once incremental ingest and maintained tables over landing folders."""
