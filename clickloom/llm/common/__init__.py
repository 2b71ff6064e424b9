"""Shared utilities for corpus operators: word tokenization, Arrow batching and skew-resistant joins."""
