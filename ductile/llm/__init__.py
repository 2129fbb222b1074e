"""Operators for building language-model training data: quality rules,
near-duplicate joins, vector search, chat rendering, token counts, token
files, tokenization, URL filters, source mixing and sharding.

Every operator takes and returns DataFrames. ``jobs`` holds ready-made runs
over a folder of tables.
"""
