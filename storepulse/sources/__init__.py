"""Sources and sinks: Parquet tables, CSV files, relational databases and published reports."""
