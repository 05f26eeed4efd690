"""Preparation of training text: deduplication, quality and toxicity scores, search, packing, archives."""
