"""Sources and sinks: document tables, JSON landings, Parquet layers and JDBC."""
