"""Operators that turn raw documents and web pages into training data for language models.

Nothing else in the library imports this subpackage. Each module holds one operator with its
general interface; ``jobs`` holds the ready-made jobs over a data folder.
"""
