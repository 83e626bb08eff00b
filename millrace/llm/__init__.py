"""Operators that prepare text corpora for language-model training.

Each module holds one operator with its own interface over DataFrames;
``jobs`` applies them to the tables of a folder. Nothing outside this
subpackage depends on it.
"""
