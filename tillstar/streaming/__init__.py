"""Structured Streaming versions of ingestion, edits and hourly reports."""
