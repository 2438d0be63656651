"""Readers and writers. All locations are Hadoop-compatible path strings."""
