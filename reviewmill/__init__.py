"""Product review analytics on Spark: clean exports, maintain serving tables and run queries."""
