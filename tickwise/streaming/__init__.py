"""Structured Streaming forms of the ingest, indicator and archive jobs."""
