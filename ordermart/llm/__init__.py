"""Preparation of text corpora for language-model training.

Each module holds one operator on a table of documents.  Operators take and
return DataFrames, keep every row they are not asked to drop, and read only the
columns they are told to read.
"""
