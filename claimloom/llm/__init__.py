"""Prepare a text corpus for training language models.

The operators take DataFrames of documents with an integer `doc_id` and a `text` column. Null text
is treated as empty. Other columns may have any name: reports ignore them, and functions that return
documents pass them through. Nothing else in the library depends on this package.
"""
