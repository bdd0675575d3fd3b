"""Data sources and sinks: input tables, CSV ingestion, job outputs and scratch storage."""
