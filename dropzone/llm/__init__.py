"""Operators for preparing large text corpora for language-model training.

Each module holds one operator as functions of DataFrames; ``queries`` binds
them to the ``documents``, ``pages``, ``embeddings``, ``benchmark`` and
``labels`` tables of a folder.
"""
