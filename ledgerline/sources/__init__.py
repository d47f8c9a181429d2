"""Data sources and sinks: Parquet directories, delimited files, databases and the warehouse."""
