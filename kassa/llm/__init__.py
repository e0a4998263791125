"""Operators for preparing text corpora for language-model training.

Every operator takes and returns DataFrames.  Tables of documents have the
columns ``doc_id`` and ``text``; a null text counts as empty.
"""
