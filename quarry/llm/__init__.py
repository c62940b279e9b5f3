"""Operators that prepare text for training language models: deduplication, extraction, filtering, packing and search."""
