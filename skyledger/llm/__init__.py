"""Operators that prepare text corpora for training language models.

Each operator takes a DataFrame with an integer ``doc_id`` column and a ``text`` column. Null text
is treated as empty, and other columns never affect the result, regardless of their names. Ids may
be null or duplicated; each operator documents how it handles them. ``queries`` applies the
operators to a directory of tables.
"""
