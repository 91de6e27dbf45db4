"""Data sources and sinks: schemas, drop folders, lookups, tables and the message topic."""
