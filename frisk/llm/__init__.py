"""Operators for preparing language-model training text: cleaning, de-duplication, selection, mixing and packing.

Every operator takes DataFrames and returns DataFrames; the functions named like a report (``near_copies``,
``personal_data``, ...) take ``(spark, data_dir)`` and read the ``documents``, ``labels``, ``embeddings`` or
``pages`` table of that folder.
"""
