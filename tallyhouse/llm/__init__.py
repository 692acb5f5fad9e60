"""Operators that prepare text corpora and embeddings for training language models.

Nothing else in the library imports this package. `tallyhouse.llm.jobs` applies the operators to stored tables.
"""
