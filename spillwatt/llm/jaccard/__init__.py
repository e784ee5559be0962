"""Exact Jaccard self-join of documents on their word shingles; ``join`` is the entry point."""
