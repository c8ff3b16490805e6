"""Preparation of text corpora for language-model training.

Every operator takes and returns DataFrames. Nothing else in the library
depends on this package.
"""
