"""Operators that prepare text corpora for training language models, as Spark jobs.

Each module holds one operator with its own general interface, and a job
function taking (spark, folder) that applies it to a whole table of a corpus
folder.  Nothing outside this package imports it.
"""
