"""Column expressions for grouping keys."""

from __future__ import annotations

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def all_not_null(keys: Iterable[str]) -> Column:
    """Return true where all keys are non-null. Rows with a null key do not belong to any group."""
    return reduce(operator.and_, (F.isnotnull(key) for key in keys), F.lit(True))


def key_hash(keys: Iterable[str]) -> Column:
    """Return a 64-bit hash of the key columns, independent of the order in which they are listed."""
    return F.xxhash64(*(sorted(keys) or [F.lit(0)]))


def concat_keys(keys: Iterable[str]) -> Column:
    """Concatenate the key values with '_', for reports that combine several grouping sets."""
    return F.concat_ws("_", *(F.col(key).cast("string") for key in keys))
