"""Operators that prepare text and embeddings as training data for language models.

Each module holds one operator that takes and returns DataFrames; ``jobs``
applies them to the ``documents`` and ``embeddings`` tables of a folder.
"""
