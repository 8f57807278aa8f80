"""Queue ingestion and streaming jobs that update tables incrementally."""
