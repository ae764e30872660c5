"""Operators that prepare text corpora for language-model training.

Every operator takes a DataFrame with at least ``doc_id`` and ``text`` (or the
columns its docstring names) and ignores all other columns. ``jobs`` applies
the operators to a folder of tables.
"""
