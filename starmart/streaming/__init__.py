"""Structured Streaming versions of ingest, fact building, counts, upserts and checks."""
