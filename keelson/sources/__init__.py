"""Sources and sinks: Parquet tables, raw CSV lines, CSV and JSON outputs, stores."""
