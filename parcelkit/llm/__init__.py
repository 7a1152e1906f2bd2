"""Preparing text for language-model training: filters, duplicates, tokens, packing.

Every operator takes a DataFrame of documents and returns a DataFrame. Operators
that score documents keep all input columns and add their own; an input column
that already has the name of an added one is replaced. Null texts count as empty.
"""
