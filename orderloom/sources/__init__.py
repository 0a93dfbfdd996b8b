"""Data sources, schemas and table storage."""
