"""Operators that prepare text and vectors for training language models.

Each module holds one operator with its own interface; ``jobs`` applies them
to the tables of one folder.  Nothing else in the library depends on this
subpackage.
"""
