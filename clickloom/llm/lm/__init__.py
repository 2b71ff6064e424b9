"""A class-based n-gram language model that scores documents by perplexity."""
