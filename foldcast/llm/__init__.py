"""LLM training corpus preparation: filtering, deduplication and sequence packing.

Nothing else in the library imports this package. It requires the ``llm`` extra on every node.
"""
