"""Operators that prepare text for language-model training.

Each module holds one operator that takes and returns DataFrames; ``queries`` applies them to
the tables of a folder.
"""
