"""Operators that prepare text corpora for training language models.

Each module holds one operator and the job that applies it to a folder of
tables. Jobs take ``(spark, folder)`` and read ``<folder>/documents.parquet``
or ``<folder>/embeddings.parquet``.
"""
