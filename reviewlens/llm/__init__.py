"""Corpus preparation for language-model training: filters, near-duplicate removal, mixing, tokens."""
