"""Operators for preparing language-model training data with Spark.

Each module holds one operator on plain DataFrames; ``queries`` applies them to the
stored ``documents``, ``pages``, ``embeddings`` and ``labels`` tables.
"""
