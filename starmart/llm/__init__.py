"""Operators that prepare text corpora for training language models.

Every operator takes and returns DataFrames; ``starmart.llm.queries`` applies
each one to its whole table.  Texts are judged in full, a null text counts as
an empty one, and columns that an operator does not use are ignored, whatever
their names.
"""
