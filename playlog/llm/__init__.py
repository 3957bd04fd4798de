"""Corpus preparation for language-model training: filtering, deduplication, extraction, search and encoding.

Every operator takes and returns DataFrames and reads only the columns it is
given by name, so further columns of its input never clash with its own.
"""
