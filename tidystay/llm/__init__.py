"""Prepare a text corpus for language-model training: filter, deduplicate, decontaminate, mix and tokenise.

The operators take DataFrames with ``doc_id`` and ``text`` columns and ignore all others, regardless of name.
``queries`` applies each operator to the tables in a data directory. Nothing outside this package imports it.
"""
