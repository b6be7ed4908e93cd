"""Monthly pipeline jobs and their checks, from file ingestion to publishing predictions."""
