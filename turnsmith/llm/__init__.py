"""Operators that turn crawled documents, pages and conversations into pre-training data.

A document table has the columns ``doc_id`` and ``text``; some operators also read ``lang`` and ``source``.
Any other columns, regardless of name, are ignored by reporting operators and passed through unchanged by
filtering operators.
"""
