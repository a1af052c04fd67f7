"""Preparing text corpora for language-model training: scoring, filtering, deduplication, mixing."""
