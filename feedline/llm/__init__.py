"""Preparation of language-model training data: cleaning, selection, deduplication and mixing.

Each module holds one operator that takes and returns DataFrames.  ``queries``
applies the operators to whole stored tables.
"""
