"""Sources and sinks: landing tables, CSV files, rate payloads, catalog tables, JDBC."""
