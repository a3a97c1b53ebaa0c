"""Operators that turn a crawled corpus into training data for language models.

Nothing else in the library imports this subpackage. See `corpus` for how all of its operators
handle missing values, duplicate rows and extra columns.
"""
