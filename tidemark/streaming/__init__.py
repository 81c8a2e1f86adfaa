"""Structured Streaming jobs: change batches and digests, alerts, dedup, ingest."""
