"""Preparation of language-model training data: quality, duplicates, privacy, mixing, packing and file formats.

Each module holds one operator with a general interface and the job that
applies it to the shared tables.  Jobs take ``(spark, tables_dir)``.
"""
