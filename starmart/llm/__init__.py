"""Operators that prepare text, pages and vectors for training language models.

Each module holds one operator and the job that applies it to a data folder.  Null texts count
as empty, empty tables give empty results, and columns the operator does not know pass through
or are ignored; where an input column has the name of a result column, the result replaces it.
"""
