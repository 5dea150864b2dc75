"""Operators that prepare text corpora for training language models.

Each operator takes DataFrames and returns DataFrames; ``queries`` applies them to the
corpus tables. Nothing outside this package imports it.
"""
