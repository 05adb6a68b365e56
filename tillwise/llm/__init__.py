"""Corpus preparation for language-model training: filtering, deduplication, scanning, tokens and shards."""
