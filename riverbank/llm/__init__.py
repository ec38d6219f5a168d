"""Operators for preparing language-model training data.

Each module holds one operator with a general interface (DataFrame in,
DataFrame out); :mod:`riverbank.llm.jobs` applies them to the document tables
of a folder.  Nothing else in the library depends on this subpackage.
"""
