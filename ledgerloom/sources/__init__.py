"""Sources and sinks: Parquet tables, JSON-array collections, snapshots, files."""
