"""Operators that turn a raw text corpus into training data for language models.

Each module contains one operator or a shared helper; ``queries`` applies the operators
to stored tables. Nothing else in the library depends on this subpackage.
"""
