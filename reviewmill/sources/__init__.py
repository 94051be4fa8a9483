"""Readers that convert source data to the export schema: the seven review columns, all strings."""
