"""Add grouped features to an event table while minimizing shuffles and partition skew."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickloom.operators.arrays import (
    can_vectorize,
    add_vectorized_features,
    on_whole_groups,
)
from clickloom.operators.features import (
    Feature,
    GroupFeature,
    SequenceFeature,
    names,
    filter_by_kind,
)
from clickloom.operators.key_sets import (
    Keys,
    group_by_key_set,
    most_common_keys,
    filter_by_partition_keys,
)
from clickloom.operators.lookups import build_aggregate_tables, skew_join
from clickloom.operators.skew import HotGroups, SkewProfile
from clickloom.operators.windows import add_chunked_sequence_features, over_whole_groups
from clickloom.runtime.scratch import materialize

# Materialize hot rows when they are aggregated by at least this many key sets, so that each pass scans
# only those rows instead of the full table.
MIN_KEY_SETS_TO_EXTRACT = 5

# Partition sequence features by a subset of their keys if that saves at least this many joins and leaves
# less than this fraction of the rows in hot groups.
MIN_JOINS_TO_SAVE = 2
MAX_HOT_FRACTION = 0.5


def add_features(
    df: DataFrame,
    features: Iterable[Feature],
    order_by: Sequence[str | Column] = ("row_id",),
    *,
    plain_rows: DataFrame | None = None,
    keep: Callable[[DataFrame], DataFrame] = materialize,
) -> DataFrame:
    """Return `df` with one additional column per feature.

    Features with overlapping keys share a shuffle. Hot groups are detected up front: their aggregates
    are computed separately and joined back, and their sequence features are computed in chunks.

    Args:
        df: The input events. Scanned more than once.
        features: The features to add. Duplicates are ignored.
        order_by: Ascending sort columns for sequence features. They should uniquely identify each row
            within a group; see `with_tiebreaker`.
        plain_rows: A cheaper source of the same rows, for when `df` is expensive to compute. Must
            include all feature input columns.
        keep: Materializes an intermediate DataFrame. Pass `Scratch.keep` to have it cleaned up before
            the application ends.
    """
    features = list(dict.fromkeys(features))
    if len(set(names(features))) < len(features):
        raise ValueError("different features have the same name; give them aliases")
    if conflicting_columns := set(names(features)) & set(df.columns):
        raise ValueError(
            f"the rows have these columns already: {sorted(conflicting_columns)}"
        )
    plain_rows = df if plain_rows is None else plain_rows
    sort_key = _place(order_by)
    stages, join_features = _plan_shared_shuffles(
        features, _find_coarser_partition_keys(plain_rows, features)
    )
    skew = SkewProfile(plain_rows, [*stages, *group_by_key_set(features)])

    result = df
    # Run the stage with the most features last, so its many columns avoid the other stages' shuffles.
    for partition_keys, stage_features in reversed(stages.items()):
        hot_groups = skew.hot(partition_keys)
        # When the data fits in one task, starting Python workers takes longer than running the windows.
        vectorize = skew.fixed_tasks and can_vectorize(result, stage_features, sort_key)
        add_unchunked = on_whole_groups if vectorize else over_whole_groups
        materialize_hot = (
            len(group_by_key_set(stage_features)) >= MIN_KEY_SETS_TO_EXTRACT
        )
        if not hot_groups:
            result = add_unchunked(
                result, partition_keys, stage_features, sort_key, skew.fixed_tasks
            )
        elif vectorize and filter_by_kind(stage_features, SequenceFeature):
            result = add_vectorized_features(
                result,
                plain_rows,
                hot_groups,
                stage_features,
                sort_key,
                keep if materialize_hot else None,
            )
        elif not filter_by_kind(stage_features, GroupFeature):
            result = add_chunked_sequence_features(
                result, plain_rows, hot_groups, stage_features, sort_key
            )
        else:
            is_hot = hot_groups.holds_row()
            hot_source_df = plain_rows.filter(is_hot)
            if materialize_hot:
                hot_source_df = keep(hot_source_df)
            hot_df = hot_source_df if result is plain_rows else result.filter(is_hot)
            cold_df = add_unchunked(
                result.filter(~is_hot),
                partition_keys,
                stage_features,
                sort_key,
                skew.fixed_tasks,
            )
            result = cold_df.unionByName(
                _add_hot_group_features(
                    hot_df, hot_source_df, hot_groups, stage_features, sort_key, skew
                )
            )
    result = skew_join(result, build_aggregate_tables(plain_rows, join_features), skew)
    return result.select(*df.columns, *(feature.output() for feature in features))


def _place(order_by: Sequence[str | Column]) -> Column:
    """Combine the columns into one sort key. A single column stays unwrapped, as a plain number sorts fastest."""
    columns = [
        F.col(column) if isinstance(column, str) else column for column in order_by
    ]
    if len(columns) == 1:
        return columns[0]
    return F.struct(
        *(column.alias(f"by_{index}") for index, column in enumerate(columns))
    )


def _find_coarser_partition_keys(
    df: DataFrame, features: Sequence[Feature]
) -> list[Keys]:
    """Find subsets of the sequence keys whose shuffle can be reused by several group features on a large table.

    Each of those features would otherwise need a join, and therefore a full shuffle. A subset is skipped
    if most rows fall in its hot groups, since their aggregates must be joined anyway.
    """
    group_features = filter_by_kind(features, GroupFeature)
    sequence_keys = list(group_by_key_set(filter_by_kind(features, SequenceFeature)))

    def count_covered_key_sets(partition_keys: Keys) -> int:
        return len(
            group_by_key_set(filter_by_partition_keys(group_features, partition_keys))
        )

    subsets = (
        tuple(key for key in keys if key in feat.keys)
        for keys in sequence_keys
        for feat in group_features
    )
    min_covered = (
        max(map(count_covered_key_sets, sequence_keys), default=0) + MIN_JOINS_TO_SAVE
    )
    candidates = [
        keys
        for keys in dict.fromkeys(subsets)
        if keys and count_covered_key_sets(keys) >= min_covered
    ]
    skew = SkewProfile(df, candidates)
    return [
        keys
        for keys in candidates
        if skew.fixed_tasks and skew.hot_share(keys) < MAX_HOT_FRACTION
    ]


def _plan_shared_shuffles(
    features: Sequence[Feature], coarser_key_sets: Sequence[Keys] = ()
) -> tuple[dict[Keys, list[Feature]], list[GroupFeature]]:
    """Return the features grouped into stages by partition keys, and the remaining group features to join.

    Sequence features always need a shuffle, so their key sets are the candidate partition keys. Only the
    first (largest) stage also includes group features, since that can make it scan its input twice. That
    stage may be partitioned by one of `coarser_key_sets`.
    """
    stages: dict[Keys, list[Feature]] = {}
    remaining = list(features)

    def get_stage_features(partition_keys: Keys) -> list[Feature]:
        return filter_by_partition_keys(
            filter_by_kind(remaining, SequenceFeature) if stages else remaining,
            partition_keys,
        )

    candidates = [
        *group_by_key_set(filter_by_kind(remaining, SequenceFeature)),
        *coarser_key_sets,
    ]
    if not candidates and (
        shared_keys := most_common_keys(group_by_key_set(remaining))
    ):
        candidates = [shared_keys]
    while candidates:
        partition_keys = max(candidates, key=lambda keys: len(get_stage_features(keys)))
        stages[partition_keys] = get_stage_features(partition_keys)
        remaining = [
            feature for feature in remaining if feature not in stages[partition_keys]
        ]
        candidates = list(group_by_key_set(filter_by_kind(remaining, SequenceFeature)))
    return stages, remaining


def _add_hot_group_features(
    hot_df: DataFrame,
    plain_rows: DataFrame,
    hot_groups: HotGroups,
    features: Sequence[Feature],
    place: Column,
    skew: SkewProfile,
) -> DataFrame:
    """Add sequence and group features to rows that all belong to hot groups. `plain_rows` holds the same rows."""
    result = hot_df
    if sequence_features := filter_by_kind(features, SequenceFeature):
        result = add_chunked_sequence_features(
            hot_df, plain_rows, hot_groups, sequence_features, place
        )
    return skew_join(
        result,
        build_aggregate_tables(plain_rows, filter_by_kind(features, GroupFeature)),
        skew,
    )
