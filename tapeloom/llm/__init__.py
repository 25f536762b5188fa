"""Corpus preparation for language-model training: cleaning, deduplication, scoring, search and token output.

Documents are rows with ``doc_id`` (long) and ``text`` columns. Operators that add columns overwrite existing columns
of the same name and preserve all others. Nothing else in the library depends on this package.
"""
