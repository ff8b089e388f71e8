"""Sources and sinks: table readers, raw-log ingestion and partitioned writers."""
