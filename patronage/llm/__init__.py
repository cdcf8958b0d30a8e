"""Operators that turn raw web text into training data for language models.

Each module holds one operator with a general interface over any DataFrame
and a query function of ``(spark, tables_root)`` that applies it to a stored
table. Nothing else in the library imports this subpackage.
"""
