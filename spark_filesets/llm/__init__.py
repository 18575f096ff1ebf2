"""Operators that turn a collection of documents into training data for language models.

Every operator processes texts without truncation and returns no rows for empty input. Columns that an operator does
not reference never affect its result, even if they are null or share a name with one of its own columns.

Nothing else in the library depends on this subpackage.
"""
