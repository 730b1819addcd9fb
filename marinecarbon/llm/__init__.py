"""Operators for preparing language-model training data: cleaning, deduplication, packing, search."""
