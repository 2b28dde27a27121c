"""Operators for preparing text corpora that train language models.

Each module holds one operator on DataFrames; ``queries`` applies them to the
tables of a data folder.
"""
