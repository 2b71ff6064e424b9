"""Prepare text corpora for training language models: extract, score, deduplicate, format and pack.

A documents table has the columns `doc_id` (an integer) and `text`. Every operator processes the full
text, treats null text as an empty string, and ignores columns that it does not reference.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it ships with each task and need not be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
