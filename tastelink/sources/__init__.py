"""Sources and sinks: Parquet tables, CSV exports, ordered text and versioned tables."""
