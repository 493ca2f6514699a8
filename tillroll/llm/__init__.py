"""Text preprocessing for LLM training: filtering, deduplication, tokenization and packing.

Operators take documents with an integer ``doc_id`` and a ``text`` column. Null text is treated as
an empty string. Extra columns are never read, so their names cannot collide with output columns;
filters pass them through unchanged. Empty input produces an empty result with the usual schema.
"""
