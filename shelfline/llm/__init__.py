"""Preparing text corpora for training language models: scoring, filtering, removing duplicates, encoding and packing."""
