"""Preparing text for language-model training: filters, deduplication and mixing.

Each module holds one operator that takes DataFrames and parameters, and the
job that applies it to a tables folder.  Nothing outside this subpackage
imports it.
"""
