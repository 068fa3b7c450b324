"""Operators that turn raw documents into training data for language models.

All operators accept empty DataFrames, text of any length and extra columns of any name, and treat null text as empty.
Rows with the same ID are assumed to be duplicates. Each operator documents how it handles duplicates, null IDs and
ties.
"""
