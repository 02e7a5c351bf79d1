"""Sources and sinks: Parquet tables, header CSV, JDBC, image folders and manifests."""
