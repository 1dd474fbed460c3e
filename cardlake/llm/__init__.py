"""Operators for preparing text, pages and embeddings as training data.

Each module holds one operator with a general interface; ``queries`` applies
them to a folder of tables.  Nothing outside this subpackage imports it.
"""
