"""Preparation of text corpora for training language models.

Each module holds one operator on a ``documents`` table (``doc_id``, ``text`` and any other
columns) and a job ``(spark, data_dir) -> DataFrame`` that applies it to a folder of tables.
Nothing else in the library depends on this subpackage.
"""
