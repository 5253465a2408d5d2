"""Prepare a text corpus for language model training.

The operators take a documents table with a ``text`` column, plus an integer ``doc_id`` when the
output references documents. Nothing else in the library depends on this package.
"""
