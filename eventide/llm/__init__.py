"""Corpus preparation for language models: scoring, deduplication, tokenization, packing, archives."""
