"""Operators for preparing text corpora for language-model training.

Every operator takes and returns DataFrames; nothing outside this package
imports it.
"""
