"""Operators that prepare text corpora for training language models.

Each module holds one operator as a ``DataFrame -> DataFrame`` function; ``queries`` applies
them to whole tables of a folder. Nothing else in the library imports this subpackage.
"""
