"""Preparation of text corpora for language-model training, as Spark jobs.

Every operator takes a DataFrame with an id and a text column, works on whole
texts and returns a DataFrame. `queries` applies them to a folder of tables.
"""
