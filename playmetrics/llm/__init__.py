"""Operators that prepare a text corpus for training language models.

Each module holds one operator: a function from DataFrame to DataFrame with its parameters as
arguments. ``jobs`` applies them to the tables of a folder. Texts are always read whole; a
null text counts as an empty one. Nothing else in the library imports this package.
"""
