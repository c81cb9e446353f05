"""Operators for preparing text corpora as training data.

Each module holds one operator on DataFrames; ``queries`` applies them to the
tables of a folder.  Nothing outside this package imports it.
"""
