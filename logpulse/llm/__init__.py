"""Preparing text corpora for language model training, as Spark jobs.

Each module holds one operator (DataFrame in, DataFrame out) and the query
that applies it to a stored table with production parameters.
"""
