"""Sources and sinks: Parquet tables, the landing folder and shared scratch space."""
