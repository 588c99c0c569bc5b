"""Operators that prepare text corpora for training language models.

Every operator takes DataFrames and column names and returns a DataFrame. The
text work runs in Arrow batches inside Spark tasks; Spark partitions, shuffles
and aggregates everything that crosses documents.
"""
