"""Corpus preparation for LLM training: archives, filtering, deduplication and tokenization.

A documents table has `doc_id` (an integer) and `text`. Operators that scan their input more than
once are fastest on a materialized table. Nothing else in the library depends on this package.
"""
