"""Session settings, shared storage and concurrent job submission."""
