"""Operators that prepare text for language-model training, one module each.

Nothing outside this package imports it.
"""
