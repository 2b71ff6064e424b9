"""Render conversations as training text using compiled chat templates."""
