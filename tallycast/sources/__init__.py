"""I/O for data and models: Parquet, delimited files, keyed tables and scratch storage."""
