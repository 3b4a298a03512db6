"""Preparation of text corpora for language models: cleaning, deduplication,
language identification, tokenisation and scoring of document tables."""
