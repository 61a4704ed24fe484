"""Operators for preparing language-model training data.

Each module holds one operator over Spark DataFrames; :mod:`cadence.llm.queries` applies them
with production settings to the ``documents``, ``embeddings``, ``benchmark`` and ``labels`` tables.
"""
