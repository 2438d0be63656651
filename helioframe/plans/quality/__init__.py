"""Data quality checks for issues that cleaning misses: gaps, conflicts, implausible values and sensor drift."""
