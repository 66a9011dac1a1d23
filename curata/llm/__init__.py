"""Preparing text, pages and vectors for language-model training at scale.

Nothing else in the library imports this subpackage; it can be left out.
"""
