"""Table sources and sinks: Parquet folders, CSV feeds, JDBC and the SQL catalog."""
