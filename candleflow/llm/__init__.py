"""Operators for preparing text corpora for language-model training.

The subpackage stands alone: the rest of the library does not import it.
"""
