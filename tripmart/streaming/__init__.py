"""Structured Streaming versions of the ingest, silver and running reports."""
