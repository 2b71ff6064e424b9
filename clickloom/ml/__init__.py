"""Boosted trees on MLlib, with feature preparation, metrics and model explanations."""
