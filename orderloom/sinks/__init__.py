"""Data sinks: per-run staging, and tables written by full overwrite, monthly overwrite or upsert."""
