"""Operators that prepare text corpora for language-model training.

Each module holds one operator and the small query that applies it to the
landed tables. Nothing outside this subpackage imports it.
"""
