"""Sources and sinks: Parquet tables, headered CSV, the table store and the JSON report."""
