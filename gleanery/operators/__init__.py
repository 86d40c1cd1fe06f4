"""Reusable, table-agnostic DataFrame transformations.

Operators take column names, which must be plain identifiers. Temporary columns are prefixed with an
underscore and never appear in the output.
"""
