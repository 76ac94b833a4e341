"""Preparing text corpora for training language models.

Filters, deduplicates, cleans, mixes, formats and shards documents. Every
operator takes a DataFrame and the names of its columns and returns a
DataFrame; :mod:`cardwatch.llm.queries` applies them to whole tables.
"""
