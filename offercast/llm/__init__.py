"""Operators that turn a text corpus into training data for language models.

A documents table has `doc_id` (integer) and `text` columns; some operators also require `lang` or `source`.
Nothing else in the library depends on this subpackage.
"""
