"""Domain-agnostic utilities for large and skewed datasets."""
