"""Preparation of training text: scans, duplicate removal, quality, mixing,
token files, packing, vector search and toxicity scores.

Every module holds one operator on DataFrames; ``jobs`` applies them to the
tables of a folder.
"""
