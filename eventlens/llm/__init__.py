"""Preparation of text corpora for language-model training.

Each module holds one operator on DataFrames and the job that applies it to a
whole ``documents`` or ``pages`` table. Nothing else in the library imports
this package.
"""
