"""Sources and sinks: Parquet tables, ZIP flight archives and the run journal."""
