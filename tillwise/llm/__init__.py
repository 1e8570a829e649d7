"""Operators that prepare a text corpus for training language models.

Nothing else in the library imports this subpackage. Every operator takes a DataFrame, works
on whole texts and whole tables, and returns a DataFrame; ``queries`` applies each of them to
the ``documents`` or ``embeddings`` table of a folder.
"""
