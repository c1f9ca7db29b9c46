"""Operators that prepare large text corpora for training language models.

Each module holds one operator: a function from DataFrames to a DataFrame, and a job of
(spark, tables_dir) that applies it to the whole ``documents`` or ``embeddings`` table.
``words`` and ``blocks`` hold what several operators share.
"""
