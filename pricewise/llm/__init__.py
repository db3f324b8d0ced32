"""Preparation of text corpora for language-model training.

Every operator takes DataFrames and returns a DataFrame.  ``queries.py`` holds
the ready-made jobs over a folder of tables.
"""
