"""Operators for preparing text corpora: scoring, deduplication, redaction, encoding.

Each module holds one operator with a general interface over DataFrames and a
thin job function taking ``(spark, folder)`` that applies it to the tables of
that folder.
"""
