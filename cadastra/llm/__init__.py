"""Operators for preparing language-model training data.

Each module holds one operator on a ``documents`` or ``embeddings`` table and
can be used on its own; ``queries`` applies each of them to a folder of tables.
"""
