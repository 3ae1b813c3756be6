"""Operators that turn raw documents, web pages and embeddings into training data.

Each module holds one operator with its own general interface; ``queries``
applies them to the tables of a data folder.
"""
