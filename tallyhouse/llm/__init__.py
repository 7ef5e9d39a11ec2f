"""Preparing text, vectors and web pages for training language models.

Each module holds one operator with a general interface; :mod:`tallyhouse.llm.queries` applies them to the tables
of a data folder.
"""
