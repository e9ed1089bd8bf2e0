"""Preparing text corpora for language-model training: filtering, deduplication, scanning, packing.

Every operator is a function from DataFrames to DataFrames. ``queries`` applies
each to the table it is meant for.
"""
