"""Compute vectorized features for a large table with a single shuffle.

Window functions spend most of their time re-sorting and copying full rows for every key set. Here each task
factorizes its group keys instead. `SkewProfile` bounds the rows per task, so they fit in memory regardless
of table size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    FloatType,
    IntegralType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from clickloom.functions.keys import all_not_null
from clickloom.functions.times import SECONDS_PER_DAY
from clickloom.operators.features import (
    Count,
    DistinctCount,
    Feature,
    Gap,
    GroupFeature,
    Mean,
    NextGap,
    PreviousGap,
    RunningCount,
    SequenceFeature,
    Variance,
    required_columns,
    filter_by_kind,
)
from clickloom.operators.group_math import (
    CARRY_COLUMN_TYPES,
    MICROS_PER_SECOND,
    ORDER,
    FeatureSpec,
    featured_batches,
)
from clickloom.operators.key_sets import group_by_key_set
from clickloom.operators.skew import HotGroups
from clickloom.operators.windows import (
    CHUNK_ID,
    ORDER_KEY,
    compute_chunk_carry,
    sequence_operands,
)

# Feature classes that can be vectorized, mapped to the required type of their value column.
VALUE_TYPES = {
    Count: None,
    RunningCount: None,
    DistinctCount: IntegralType,
    Mean: IntegralType,
    Variance: IntegralType,
    NextGap: TimestampNTZType,
    PreviousGap: TimestampNTZType,
}
PRIMITIVE_TYPES = (
    IntegralType,
    FloatType,
    DoubleType,
    BooleanType,
    StringType,
    DateType,
    TimestampNTZType,
)

# With fewer key sets, the window sorts cost no more than serializing the rows to Python and back.
MIN_KEY_SETS_FOR_ARRAYS = 3


def can_vectorize(rows: DataFrame, features: Sequence[Feature], place: Column) -> bool:
    """Whether these are many built-in features of plain rows, with whole numbers as keys and order."""
    key_sets = {
        frozenset(feat.columns if type(feat) is DistinctCount else feat.keys)
        for feat in features
    }
    if len(key_sets) < MIN_KEY_SETS_FOR_ARRAYS or not all(
        type(feat) in VALUE_TYPES for feat in features
    ):
        return False
    expected = [
        (key, IntegralType) for keys in group_by_key_set(features) for key in keys
    ]
    expected += [
        (feat.value, dtype) for feat in features if (dtype := VALUE_TYPES[type(feat)])
    ]
    if filter_by_kind(features, SequenceFeature):
        expected.append((place, IntegralType))
    schema = rows.select([column for column, _ in expected]).schema
    all_primitive = all(
        isinstance(field.dataType, PRIMITIVE_TYPES) for field in rows.schema
    )
    return all_primitive and all(
        isinstance(field.dataType, dtype) for field, (_, dtype) in zip(schema, expected)
    )


def on_whole_groups(
    rows: DataFrame,
    anchor: Sequence[str],
    features: Sequence[Feature],
    place: Column,
    tasks: int,
) -> DataFrame:
    """Repartition by `anchor` and add the features. Assumes no `anchor` group is hot."""
    shuffled_df = rows.repartition(tasks if anchor else 1, *anchor)
    null_carry_columns = {
        name: F.lit(None).cast(dtype) for name, dtype in CARRY_COLUMN_TYPES.items()
    }
    return _compute_features(
        shuffled_df.withColumns(null_carry_columns),
        rows.schema,
        anchor,
        features,
        place,
    )


def add_vectorized_features(
    rows: DataFrame,
    plain_rows: DataFrame,
    hot_groups: HotGroups,
    features: Sequence[Feature],
    place: Column,
    keep: Callable[[DataFrame], DataFrame] | None,
) -> DataFrame:
    """Add the features, splitting each hot group into chunks that are distributed across tasks.

    Synthetic carry rows give each chunk its group aggregates and sequence state from the other chunks.
    They are built from the hot rows of `plain_rows`, which holds the same rows as `rows`. If provided,
    `keep` materializes those hot rows first.
    """
    assign_chunks = hot_groups.cutter(plain_rows, place, CHUNK_ID)
    inputs = required_columns(features)
    hot_df = assign_chunks(plain_rows.filter(hot_groups.holds_row())).select(
        *inputs, place.alias(ORDER_KEY), CHUNK_ID
    )
    carry_dfs = _stand_ins(keep(hot_df) if keep else hot_df, features)
    union = partial(DataFrame.unionByName, allowMissingColumns=True)
    partition_keys = [*sorted(hot_groups.keys), CHUNK_ID]
    shuffled_df = reduce(union, carry_dfs, assign_chunks(rows)).repartition(
        hot_groups.tasks, *partition_keys
    )
    return _compute_features(shuffled_df, rows.schema, partition_keys, features, place)


def _stand_ins(hot_df: DataFrame, features: Sequence[Feature]) -> Iterator[DataFrame]:
    """Yield DataFrames with one carry row (keys, chunk ID, carry value) per feature, group and chunk."""

    def unpivot(wide_df: DataFrame, key_features: Sequence[Feature]) -> DataFrame:
        carry_structs = F.array(
            *(_carried(features.index(feature), feature) for feature in key_features)
        )
        return wide_df.select(*key_features[0].keys, CHUNK_ID, F.inline(carry_structs))

    for key_features in group_by_key_set(
        filter_by_kind(features, SequenceFeature)
    ).values():
        yield unpivot(
            compute_chunk_carry(
                hot_df.withColumns(sequence_operands(key_features)), key_features
            ),
            key_features,
        )
    for keys, key_features in group_by_key_set(
        filter_by_kind(features, GroupFeature)
    ).items():
        aggs = (feature.aggregate().alias(feature.name) for feature in key_features)
        valid_df = hot_df.filter(all_not_null(keys))
        chunks_df = valid_df.select(*keys, CHUNK_ID).distinct()
        yield unpivot(
            chunks_df.join(
                valid_df.groupBy(*keys).agg(*aggs).hint("merge"), [*keys] or None
            ),
            key_features,
        )


def _carried(number: int, feature: Feature) -> Column:
    """Pack the feature's index and value into the carry struct shared by all features."""
    value, null = F.col(feature.name), F.lit(None)
    if isinstance(feature, Gap):
        value = value.cast("decimal(19, 6)") * MICROS_PER_SECOND
    long_value, double_value = (
        (null, value) if _result_type(feature) == DoubleType() else (value, null)
    )
    fields = zip((F.lit(number), long_value, double_value), CARRY_COLUMN_TYPES.items())
    return F.struct(
        *(column.cast(dtype).alias(name) for column, (name, dtype) in fields)
    )


def _compute_features(
    shuffled_df: DataFrame,
    kept: StructType,
    anchor: Sequence[str],
    features: Sequence[Feature],
    place: Column,
) -> DataFrame:
    """Return the `kept` columns plus the features. The input must already be partitioned by `anchor`."""
    if filter_by_kind(features, SequenceFeature):
        shuffled_df = shuffled_df.withColumn(ORDER, place)
    specs = [
        FeatureSpec(
            feature.name,
            feature.kind,
            tuple(dict.fromkeys((*anchor, *feature.keys))),
            feature.value,
            SECONDS_PER_DAY if _result_type(feature) == FloatType() else None,
        )
        for feature in features
    ]
    compute = partial(featured_batches, kept=kept.names, anchor=anchor, recipes=specs)
    feature_fields = (
        StructField(feature.name, _result_type(feature)) for feature in features
    )
    return shuffled_df.mapInArrow(compute, StructType([*kept, *feature_fields]))


def _result_type(feature: Feature) -> DataType:
    if isinstance(feature, Mean | Variance):
        return DoubleType()
    return FloatType() if isinstance(feature, Gap) and feature.wrap_day else LongType()
