"""Operators that prepare a text corpus for training language models.

Input tables follow the `documents` schema, with an integer `doc_id` and a `text` column. Nothing
else in the library depends on this subpackage.
"""
