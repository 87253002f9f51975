"""Landing tables, raw text landing, and the ingest jobs with their quarantines."""
