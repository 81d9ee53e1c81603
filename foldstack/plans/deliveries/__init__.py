"""Jobs that ingest and validate delivered CSV files and query the data dictionary."""
