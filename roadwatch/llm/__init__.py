"""Preparation of text corpora for language-model training on Spark.

Every operator takes a DataFrame holding ``doc_id`` and ``text`` (other
columns are ignored, whatever their names) and returns a new DataFrame or a
column expression; :mod:`roadwatch.llm.queries` applies them to a data folder.
"""
