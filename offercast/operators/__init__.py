"""DataFrame operators. Column names are passed as arguments, so they work on any entity-by-month data."""
