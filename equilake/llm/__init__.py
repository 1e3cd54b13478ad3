"""Operators that prepare a text corpus for training language models.

Operators take documents as a DataFrame with `doc_id` and `text` columns. Null text is treated as
empty, and texts are never truncated. Nothing else in the library depends on this package.
"""
