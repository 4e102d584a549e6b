"""Corpus operators for training-data pipelines: filtering, deduplication, scoring, encoding."""
