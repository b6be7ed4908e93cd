"""Source file ingestion, table storage and exports."""
