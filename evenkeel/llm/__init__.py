"""Operators that prepare a text corpus for training language models.

Documents are rows with ``doc_id`` and ``text`` columns. Operators that add columns overwrite any with the
same name and preserve the rest. ``jobs`` applies each operator to a directory of Parquet tables.
Nothing else in the library depends on this package.
"""
