"""Batch jobs on the event log: ingestion, reports, labels, features and training sets."""
