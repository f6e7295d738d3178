"""Prepare text for training a language model: filter, deduplicate, format, tokenize and shard.

A corpus is a DataFrame with ``doc_id`` and ``text`` columns. Every operator processes texts without
truncation and returns an empty DataFrame for empty input. Additional columns may have any name.

Nothing else in the library imports this package, so it can be left out of an installation.
"""
