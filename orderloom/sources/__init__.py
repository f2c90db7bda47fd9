"""Data sources: files, catalog tables, databases, inline tables and temporary tables."""
