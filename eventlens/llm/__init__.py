"""Preparation of training corpora: cleaning, near-duplicate search, formatting, tokens and packing.

Every operator takes DataFrames and plain parameters and returns a DataFrame; ``jobs`` holds the named
jobs over a data folder. Nothing else in the library imports this package.
"""
