"""Summary reports on click traffic and the features derived from it."""
