"""Operators that prepare text corpora for language-model training, as Spark jobs.

Each module holds one operator that takes a DataFrame of documents (or vectors), and a thin
job function taking ``(spark, folder)`` that applies it to a whole table with production
settings.
"""
