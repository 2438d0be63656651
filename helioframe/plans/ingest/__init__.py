"""Ingest and clean raw data, and audit rejected records."""
