"""Document quality grading using ordinal regression on hashed text features."""
