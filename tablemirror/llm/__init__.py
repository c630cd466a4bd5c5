"""Operators that prepare text corpora for language-model training.

Each module holds one operator over plain DataFrames; ``queries`` applies them to the
``documents`` and ``embeddings`` tables of a data folder.
"""
