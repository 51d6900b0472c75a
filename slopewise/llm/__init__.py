"""Operators for preparing language-model training data: filters, deduplication, tokens, packing, shards."""
