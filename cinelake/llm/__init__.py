"""Operators that turn a raw text corpus into training data.

Each module holds one operator with its own general interface; ``queries``
applies each of them to a whole table of the corpus.
"""
