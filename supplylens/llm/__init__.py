"""Operators that prepare text corpora for language-model training.

Each module holds one operator that takes and returns DataFrames; `queries` holds the ready-made jobs over
the tables `documents`, `benchmark` and `labels`. Nothing outside this subpackage imports it.
"""
