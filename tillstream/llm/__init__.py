"""Operators that prepare text and embeddings for training language models.

Documents are DataFrames with an integer ``doc_id`` and a ``text``; embeddings have an integer
``vec_id`` and an ``embedding``. Operators select their input columns first, so extra columns never
collide with internal ones. Nothing else in the library imports this package.
"""
