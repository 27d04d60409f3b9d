"""Batch jobs that publish results: reporting, ingestion, derived tables and monthly updates."""
