"""Corpus preparation for language model training: scoring, deduplication, mixing and sharding.

Document operators require ``doc_id`` and ``text`` columns. Other columns, regardless of name, are
ignored or passed through. A column added by an operator overwrites any column of the same name.
"""
