"""Preparing text corpora for model training: cleaning, deduplication, packing."""
