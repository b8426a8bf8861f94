"""Preparation of language-model training data: deduplication, filtering, extraction, packing.

Every module holds one operation: a general operator over DataFrames and a query that
applies it to the stored tables of one folder.
"""
