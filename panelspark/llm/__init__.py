"""Preparation of training text: deduplication, quality, mixing, tokenizing and archives.

Every module works on DataFrames; nothing outside this package imports it.
"""
