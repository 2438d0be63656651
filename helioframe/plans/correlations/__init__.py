"""Batch jobs that compute correlations between measures and fit linear models."""
