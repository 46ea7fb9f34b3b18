"""Operators that prepare text corpora and embeddings for model training.

Every operator takes and returns DataFrames.  ``queries`` holds thin jobs
that apply them to the ``documents`` and ``embeddings`` tables of a folder.
"""
