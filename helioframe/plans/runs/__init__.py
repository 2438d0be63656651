"""Performance analysis of ingest strategies and storage layers, based on the run log."""
