"""Operators for preparing language-model training text with Spark.

Every operator takes DataFrames and the names of the columns it reads, works on
whole texts, and returns one row per document unless its docstring says otherwise.
``jobs`` applies them to a folder of tables.
"""
