"""Corpus preparation for language-model training data.

Each module holds one operator as a function on DataFrames; :mod:`jobs` applies
them to a folder of tables.
"""
