"""Operators that prepare text collections for language-model training.

Each module holds one operator: a general interface on DataFrames, and a function
``(spark, root) -> DataFrame`` that applies it to a whole table of the folder ``root``.
"""
