"""Preparation of text corpora for language-model training.

Each operator is a module of its own that takes and returns DataFrames; ``jobs``
applies them to a folder of tables.  Nothing outside this package imports it.
"""
