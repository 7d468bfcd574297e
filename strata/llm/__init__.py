"""Preparing text corpora for language-model training: filtering, deduplication, tokens, packing, archives."""
