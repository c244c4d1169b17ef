"""Operators that prepare a text corpus for training language models.

Nothing else in the library depends on this package. An operator's output columns overwrite input
columns with the same names.
"""
