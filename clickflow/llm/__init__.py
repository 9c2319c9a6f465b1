"""Preparing text corpora for language-model training, as Spark jobs.

Each module holds one operator over a table of documents; ``queries`` applies
them to the tables of a folder.
"""
