"""Structured Streaming versions of the refinement, ingest and scoring jobs."""
