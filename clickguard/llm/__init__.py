"""Preparation of text corpora for language models: scans, near-duplicates, tokens, shards."""
