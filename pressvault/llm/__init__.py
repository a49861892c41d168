"""Preparation of text corpora for training language models.

Each module holds one operator as a function from DataFrames to a DataFrame,
and a ready-to-run job ``(spark, tables_dir) -> DataFrame`` that applies it to
a whole table.  Operators select the columns they need by name, so tables may
carry any others; their results hold the id and the operator's own columns.
"""
