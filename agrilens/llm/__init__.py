"""Operators that prepare text and vectors for training language models.

Each module holds one operator with a general interface; ``jobs`` applies
them to the stored tables with production parameters. Nothing outside this
subpackage imports it.
"""
