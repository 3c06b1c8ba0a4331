"""Operators that turn a raw crawl into training data for language models.

Nothing else in the library depends on this package. See its ``README.md`` for an overview.
"""
