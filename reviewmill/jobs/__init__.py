"""Batch jobs that write or query the stored tables."""
