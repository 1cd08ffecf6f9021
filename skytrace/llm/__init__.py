"""Operators that prepare text for training language models.

Each module holds one operator on DataFrames and a query function of (spark, data folder) that
applies it to a whole table. Texts are processed whole, and every intermediate result stays on the
executors or in the shared folder named by ``spark.checkpoint.dir``.
"""
