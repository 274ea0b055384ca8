"""Operators for preparing language-model training data on Spark.

Each module is one operator with a general interface; ``jobs`` holds the
ready-made jobs that apply them to the corpus tables.  Nothing else in the
library imports this subpackage.
"""
