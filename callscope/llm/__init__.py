"""Preparing text corpora for language-model training, as Spark jobs.

Each module holds one operator on a table of documents: plain
``DataFrame -> DataFrame`` functions that take their column names and
parameters, and beside them a short job that runs the operator over the
``documents`` table of a folder and returns a digest of the result.
"""
