"""Preparing text corpora for language-model training, on Spark.

One module per operator; ``jobs`` applies them to the tables of a data folder.
Everything here can be removed without touching the rest of the library.
"""
