"""Preparation of text corpora for language-model training.

Each module holds one operator as functions from DataFrames to DataFrames;
queries.py applies them to a folder of tables. Nothing outside this package
imports it.
"""
