"""Structured Streaming jobs: validation, record upserts, fixed-centroid scoring, refits."""
