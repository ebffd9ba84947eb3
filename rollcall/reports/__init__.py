"""Read-only reports on users, data quality and ingestion health."""
