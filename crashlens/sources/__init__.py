"""Sources and sinks: raw tables, JSON pages, Parquet, JDBC and the paged REST reader."""
