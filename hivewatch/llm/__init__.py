"""Preparing text corpora for language models: filtering, deduplication, tokens, packing."""
