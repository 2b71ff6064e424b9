"""Click-specific pipelines built from the operators: the click log, feature sets and dataset splits."""
