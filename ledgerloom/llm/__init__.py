"""Operators that prepare text, vectors and web pages for training language models.

Each module holds one operator with its own general interface and a thin job
``(spark, tables_dir)`` that applies it to a whole table.
"""
