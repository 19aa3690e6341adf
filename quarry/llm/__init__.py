"""Operators that prepare text corpora for training language models.

Each module holds one operator: a general function over DataFrames, and a thin
query function ``(spark, data_dir)`` that applies it to a whole stored table.
Intermediate results live in the folder that ``spark.checkpoint.dir`` names.
"""
