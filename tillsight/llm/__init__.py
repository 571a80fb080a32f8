"""Preparation of text corpora for language-model training, on Spark.

Each module is one operator: it takes DataFrames and returns DataFrames, and
``queries`` applies the operators to the tables of a folder. Nothing else in
the library imports this package.
"""
