"""Operators that prepare text and vectors for training language models.

Each module holds one operator as a function of DataFrames; ``jobs`` binds
them to the platform's ``documents``, ``labels``, ``conversations`` and
``embeddings`` tables. Nothing else in ``courtside`` imports this package.
"""
