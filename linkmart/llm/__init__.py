"""Operators that prepare text corpora for language-model training.

Each module holds one operator that takes and returns DataFrames, and a ``run_*``
function that applies it to the tables of a folder. Nothing else in the library
imports this subpackage.
"""
