"""Operators that prepare text corpora and chat logs for language-model training.

Each module holds one operator over DataFrames; ``queries`` applies them, with
production parameters, to the tables of a data folder. Nothing else in the
library imports this subpackage.
"""
