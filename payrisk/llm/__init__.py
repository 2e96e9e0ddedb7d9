"""Operators for preparing text corpora: filtering, deduplication, tokenizing, packing, archives.

Every operator takes DataFrames and returns DataFrames; ``queries`` applies
them to the tables of a folder.  Nothing outside this package imports it.
"""
