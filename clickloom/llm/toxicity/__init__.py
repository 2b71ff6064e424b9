"""Toxicity scoring with a weighted finite-state grammar of abusive clauses."""
