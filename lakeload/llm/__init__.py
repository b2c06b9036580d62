"""Operators that prepare text corpora for language-model training.

Each module holds one operator on DataFrames of documents (an id, a text and
any further columns) and a thin query function of (spark, tables_dir).
"""
