"""Incremental updates to the silver layer for new files, corrections and late-arriving readings."""
