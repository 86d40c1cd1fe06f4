"""Operators that prepare a text corpus for training language models.

Each takes a DataFrame of documents with a bigint ``doc_id`` and a string ``text``. Unless documented
otherwise, an operator returns one row per input row, preserves the input columns, overwrites any that share a
name with its outputs, and treats null text as empty. Duplicate rows are preserved, and empty input produces
empty output. ``jobs`` applies each operator to a stored table.
"""
