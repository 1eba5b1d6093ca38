"""Preparation of text corpora for training language models: scoring, deduplication, search, packing and formatting."""
