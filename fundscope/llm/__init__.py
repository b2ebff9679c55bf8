"""Operators that prepare text corpora for training language models.

Each module holds one operator on plain DataFrames and a job that applies it
to the tables of a folder. Nothing else in the library imports this package.
"""
