"""Operators that prepare text for training language models, and the queries built on them.

Nothing outside this package imports it.
"""
