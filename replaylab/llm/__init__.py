"""Preparing text for language-model training: filters, near-copy search, tokenizing and token files."""
