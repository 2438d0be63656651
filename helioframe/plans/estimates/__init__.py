"""Sketches, samples and confidence intervals."""
