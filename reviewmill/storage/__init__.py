"""Storage layer: Parquet tables, their layouts, and the warehouse of nine served tables."""
