"""Data sources and sinks: Parquet directories, CSV exports and JDBC databases."""
