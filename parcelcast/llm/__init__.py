"""Operators for building language-model training corpora on Spark.

Each module holds one operator over a DataFrame of texts; `queries` applies
them to the tables of a data folder.  Nothing else in the library imports
this package.
"""
