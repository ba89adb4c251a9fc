"""Operators for preparing language-model training data.

Tables of documents (``doc_id``, ``text``, ``lang``, ``source``), vectors and
conversations go in as DataFrames and come out as DataFrames.  Each module
holds one operator and its ``run_*`` job, which takes ``(spark, data_dir)``.
"""
