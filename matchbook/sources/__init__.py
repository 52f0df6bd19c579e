"""Table schemas, readers, carrier-file ingestion, JDBC reads and stored tables."""
