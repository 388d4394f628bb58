"""Structured Streaming jobs: ingest, labelling, running counts, merges, online k-means."""
