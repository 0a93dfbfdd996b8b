"""Data loading: the full refresh, its counters and individual steps, and export file ingestion."""
