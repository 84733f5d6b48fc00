"""Preparation of text corpora for language-model training: deduplication, tokenisation, scoring, sampling."""
