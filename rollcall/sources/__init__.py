"""Data sources and sinks: the profile service, topics, snapshots, tables and databases."""
