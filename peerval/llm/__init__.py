"""Corpus preparation for language-model training: scoring, deduplication and mixing."""
