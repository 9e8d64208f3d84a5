"""Preparation of text corpora for language-model training.

Each module holds one operation with a general interface over DataFrames and
a ``*_job`` function that applies it to the tables of a base folder.
"""
