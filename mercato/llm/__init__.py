"""Operators for preparing text corpora: filtering, deduplication, mixing, tokenization, archives and search.

Each module holds one operator over DataFrames and a job of ``(spark, source_dir)``
that applies it to a whole table.
"""
