"""Operators that prepare text corpora for language-model training.

Each module holds one operator with its own interface on DataFrames, and a thin job function of
``(spark, data_dir)`` that applies it to a whole table of a data folder.
"""
