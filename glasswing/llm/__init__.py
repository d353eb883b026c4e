"""Corpus operators for training-data pipelines: cleaning, scanning, tokenising,
near-duplicate detection and packing of text at scale."""
