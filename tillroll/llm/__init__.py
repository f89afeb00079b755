"""Preparing text corpora for language-model training, on Spark.

Each module holds one operator that takes and returns DataFrames; `jobs` applies them to the
tables of a folder.  Documents have the columns `doc_id`, `text`, `lang`, `source` and `n_chars`.
"""
