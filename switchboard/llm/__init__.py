"""LLM training corpus preparation: filtering, deduplication, mixing, packing and sharding."""
