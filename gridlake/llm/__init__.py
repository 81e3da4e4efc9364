"""Operators that prepare text corpora for language-model training.

Each module holds one operator with its own interface, and a thin query over
the ``documents`` or ``embeddings`` table.  ``common`` holds what they share.
"""
