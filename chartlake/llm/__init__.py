"""Preparation of text for language-model training: cleaning, deduplication, encoding, packing, search."""
