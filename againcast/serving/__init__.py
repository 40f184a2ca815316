"""Batch scoring and downstream business uses of the scores."""
