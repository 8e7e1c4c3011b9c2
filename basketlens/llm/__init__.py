"""Operators that prepare text, web pages and embeddings as training data for language models.

Each module holds one operator as ``DataFrame -> DataFrame`` functions; ``folder_jobs`` applies
them to a folder of tables. Nothing else in basketlens imports this package.
"""
