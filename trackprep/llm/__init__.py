"""Operators that prepare text corpora for training language models.

Each module holds one operator with a general interface and one job ``(spark, tables_dir)`` that
applies it to a whole table.  Nothing outside this subpackage imports it.
"""
