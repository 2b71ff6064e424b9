"""Positional corpus indexing and index-based benchmark decontamination."""
