"""Operators for preparing text and page corpora as training data.

Each module holds one operator with its own interface; `queries` applies them to
the tables of a corpus folder.
"""
