"""Corpus preparation for language-model training: search, tokenising, filtering, de-duplication and mixing."""
