"""Operators that prepare text for training language models.

Each module holds one operator: a function from DataFrames to a DataFrame.
Nothing outside this subpackage imports it.
"""
