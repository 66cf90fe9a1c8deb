"""Operators that prepare large text corpora for training language models.

Each module holds one operator as functions from DataFrames to DataFrames:
web archives, packing, token files, language-model scoring, benchmark
overlap, licence notices, quality rules, near-duplicate joins, URL rules and
pseudonyms.  ``queries`` applies them to the standard tables.  Nothing else in
the library imports this package.
"""
