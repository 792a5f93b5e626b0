"""Operators that prepare text corpora for training language models.

Nothing else in the library imports this subpackage.  Every operator takes and
returns DataFrames; ``queries`` applies each of them to a folder of tables.
"""
