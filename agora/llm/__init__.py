"""Preparing text corpora for language-model training.

Each module holds one operator on document, page, archive or vector tables. The
operators take DataFrames and return DataFrames; the ``*_table`` functions run
them over a folder of Parquet tables.
"""
