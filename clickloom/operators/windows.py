"""Compute multiple window features with a single shuffle.

Partitioning by a few anchor columns also co-locates the groups of every key set that includes those
columns, so all features sharing an anchor run as window functions in a single stage.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from clickloom.functions.keys import all_not_null
from clickloom.operators.features import (
    DistinctCount,
    Feature,
    GroupFeature,
    SequenceFeature,
    names,
    filter_by_kind,
)
from clickloom.operators.key_sets import sort_finest_first, filter_by_keys
from clickloom.operators.skew import HotGroups

# Temporary columns.
ORDER_KEY = "_place"  # Sort key within a group.
CHUNK_ID = "_piece"  # Index of the row's chunk within a hot group.
RUN = "_run"  # Hash of the shuffle keys.
ROW = "_row"  # Unique row id within a task.
SIDE = "_side"  # BEFORE or AFTER its chunk for a carry row, WITHIN for a data row.
CARRY_TARGET = "_stands_in_for"  # Index of the key set that a carry row belongs to.

BEFORE, WITHIN, AFTER = -1, 0, 1


def over_whole_groups(
    rows: DataFrame,
    anchor: Sequence[str],
    features: Sequence[Feature],
    place: Column,
    tasks: int | None,
) -> DataFrame:
    """Add features of any kind, assuming that no `anchor` group is hot."""
    distinct_key_sets = [
        feature.columns for feature in filter_by_kind(features, DistinctCount)
    ]
    result = _repartition_with_hash(rows, anchor, tasks).withColumn(
        ROW, F.monotonically_increasing_id()
    )
    if filter_by_kind(features, SequenceFeature):
        result = result.withColumns({ORDER_KEY: place, **sequence_operands(features)})

    for keys in sort_finest_first(
        anchor, [feature.keys for feature in features] + distinct_key_sets
    ):
        key_set_features = filter_by_keys(features, keys)
        sequence_features = filter_by_kind(key_set_features, SequenceFeature)
        window = Window.partitionBy(RUN, *keys)
        if sequence_features:
            window = window.orderBy(ORDER_KEY)
        group_window = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        exprs = {
            f.name: f.over(F.col(f.operand_name), window) for f in sequence_features
        }
        exprs |= {
            f.name: _group_window_expr(f, group_window)
            for f in filter_by_kind(key_set_features, GroupFeature)
        }
        columns = {
            name: F.when(all_not_null(keys), expr) for name, expr in exprs.items()
        }
        if set(keys) in map(set, distinct_key_sets):
            columns[_distinct_marker_name(keys)] = F.col(ROW) == F.min(ROW).over(
                group_window
            )
        result = result.withColumns(columns)
    return result.select(*rows.columns, *names(features))


def add_chunked_sequence_features(
    rows: DataFrame,
    base_df: DataFrame,
    hot_groups: HotGroups,
    features: Sequence[SequenceFeature],
    place: Column,
) -> DataFrame:
    """Add sequence features, splitting each hot group into chunks that run in separate tasks.

    The state a chunk needs from the rest of its group is shuffled with it as a carry row, so the data is
    still shuffled only once. Carry rows are built from `base_df`, which must hold the same rows as `rows`.
    """
    chunker = hot_groups.cutter(base_df, place, CHUNK_ID)
    temp_cols = {ORDER_KEY: place, **sequence_operands(features)}
    hot_df = chunker(base_df.filter(hot_groups.holds_row())).withColumns(temp_cols)
    anchor = sorted(hot_groups.keys)
    key_sets = sort_finest_first(anchor, [feature.keys for feature in features])
    result = chunker(rows).withColumn(SIDE, F.lit(WITHIN))
    for key_set_index, keys in enumerate(key_sets):
        carry_df = _stand_ins(hot_df, filter_by_keys(features, keys))
        carry_df = carry_df.withColumn(CARRY_TARGET, F.lit(key_set_index))
        result = result.unionByName(carry_df, allowMissingColumns=True)

    is_data_row = F.col(SIDE) == WITHIN
    result = _repartition_with_hash(
        result, [*anchor, CHUNK_ID], hot_groups.tasks
    ).withColumns(temp_cols)
    # Carry rows are dropped once used. Those for later key sets are null in one of the current
    # keys, so they never share a window partition with a valid group.
    for key_set_index, keys in enumerate(key_sets):
        window = Window.partitionBy(RUN, CHUNK_ID, *keys).orderBy(SIDE, ORDER_KEY)
        columns = {}
        for feature in filter_by_keys(features, keys):
            operand = F.when(is_data_row, F.col(feature.operand_name)).otherwise(
                F.col(feature.name)
            )
            columns[feature.name] = F.when(
                all_not_null(keys), feature.over(operand, window)
            )
        result = result.withColumns(columns).filter(
            is_data_row | (F.col(CARRY_TARGET) != key_set_index)
        )
    return result.select(*rows.columns, *names(features))


def compute_chunk_carry(
    hot_df: DataFrame, features: Sequence[SequenceFeature]
) -> DataFrame:
    """Compute the state each chunk carries over from its group's other chunks, for features of one key set."""
    keys = features[0].keys
    agg_exprs = [
        f.summary(F.col(f.operand_name), F.col(ORDER_KEY)).alias(f.name)
        for f in features
    ]
    summary_df = (
        hot_df.filter(all_not_null(keys)).groupBy(*keys, CHUNK_ID).agg(*agg_exprs)
    )
    chunk_window = Window.partitionBy(*keys).orderBy(CHUNK_ID)
    carry_columns = {
        feature.name: feature.carry(F.col(feature.name), chunk_window)
        for feature in features
    }
    return summary_df.withColumns(carry_columns).dropna(
        how="all", subset=list(carry_columns)
    )


def sequence_operands(features: Sequence[Feature]) -> dict[str, Column]:
    """Return the input expressions of the sequence features, keyed by temporary column name."""
    return {
        feature.operand_name: feature.operand()
        for feature in filter_by_kind(features, SequenceFeature)
    }


def _stand_ins(hot_df: DataFrame, features: Sequence[SequenceFeature]) -> DataFrame:
    """Build the carry rows that sort before and after each chunk, for features of one key set."""
    sides = sorted({AFTER if feature.looks_ahead else BEFORE for feature in features})
    return compute_chunk_carry(hot_df, features).withColumn(
        SIDE, F.explode(F.lit(sides))
    )


def _repartition_with_hash(
    rows: DataFrame, columns: Sequence[str], tasks: int | None = None
) -> DataFrame:
    """Repartition by `columns` and add their hash, which resolves most sort comparisons on its own.

    Setting `tasks` prevents adaptive query execution from coalescing the chunks of a hot group,
    which it would otherwise do because their rows compress so well.
    """
    if not columns:
        # The whole table is a single group that is already known not to be hot.
        return rows.repartition(1).withColumn(RUN, F.spark_partition_id())
    shuffled_df = (
        rows.repartition(tasks, *columns) if tasks else rows.repartition(*columns)
    )
    return shuffled_df.withColumn(RUN, F.xxhash64(*columns))


def _group_window_expr(feature: GroupFeature, window: WindowSpec) -> Column:
    """Return the window expression for a group feature.

    Window functions do not support distinct counts. Instead, one row per distinct value is marked
    using the finer key set, and the marked rows are counted.
    """
    if not isinstance(feature, DistinctCount):
        return feature.aggregate().over(window)
    if feature.value in feature.keys:
        return F.lit(1).cast("bigint")
    return F.count(
        F.when(F.col(_distinct_marker_name(feature.columns)), F.col(feature.value))
    ).over(window)


def _distinct_marker_name(keys: Sequence[str]) -> str:
    return "_one_per_" + "_and_".join(sorted(keys))
