"""Structured Streaming versions of the cleaning, enrichment and report jobs."""
