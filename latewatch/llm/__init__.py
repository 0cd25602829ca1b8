"""Operators that turn a crawl into training data: extraction, filtering, deduplication, mixing and packing."""
