"""Operators that prepare text for language-model training.

Each module holds one operator; ``jobs`` applies them to a folder of tables.
Operators take DataFrames and column-bearing rows as they are: nulls, empty and
very long texts, repeated rows and extra columns are all accepted.
"""
