"""Preparing text corpora for language-model training: tokens, de-duplication, filtering, packing."""
