"""Structured Streaming ingestion, monitors and upserts."""
