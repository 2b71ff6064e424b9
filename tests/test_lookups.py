from pyspark.sql import functions as F

from clickloom import Count, DistinctCount, Variance
from clickloom.operators.key_sets import sort_finest_first, most_common_keys
from clickloom.operators.lookups import (
    KeyedTable,
    build_aggregate_tables,
    join_keyed_tables,
    skew_join,
)
from clickloom.operators.skew import SkewProfile
from clickloom.runtime.scratch import materialize
from clickloom.runtime.session import ROWS_PER_TASK_KEY
from tests import brute_force, samples
from tests.plans import get_largest_task_share, get_physical_plan

FEATURES = [
    Count(("ip", "app")),
    Count(("os", "ip")),
    DistinctCount("ip", "os"),
    Variance("app", "os"),
]


def test_lookup_returns_group_aggregates_or_null_for_unmatched_rows(spark, either_size):
    history = samples.clicks(120, seed=1)
    new_rows = samples.clicks(200, seed=2)
    tables = build_aggregate_tables(samples.labelled(spark, history), FEATURES[:3])
    actual = join_keyed_tables(samples.labelled(spark, new_rows), tables).collect()
    assert len(actual) == len(new_rows)
    for row in actual:
        for feature in FEATURES[:3]:
            group = [
                click
                for click in history
                if all(row[k] is not None and click[k] == row[k] for k in feature.keys)
            ]
            assert row[feature.name] == (
                brute_force.expected_group_value(group, feature) if group else None
            )


def test_joined_aggregates_match_brute_force(spark, either_size):
    rows = samples.clicks(200, seed=3)
    df = samples.labelled(spark, rows)
    brute_force.assert_features(
        join_keyed_tables(df, build_aggregate_tables(df, FEATURES)), rows, FEATURES
    )


def test_hot_key_joins_across_integer_types(spark, as_if_large):
    df = spark.range(400, numPartitions=8).select(F.lit(7).cast("int").alias("k"))
    table = KeyedTable(
        ["k"],
        spark.range(10).select(F.col("id").alias("k"), (F.col("id") * 2).alias("v")),
    )
    assert [
        tuple(row)
        for row in join_keyed_tables(df, [table]).groupBy("v").count().collect()
    ] == [(14, 400)]


def test_chained_joins_do_not_increase_skew(spark, as_if_large, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    df = spark.range(3200, numPartitions=32).select(
        *((F.col("id") * 0).alias(f"k{n}") for n in range(7))
    )
    tables = [
        KeyedTable([key], spark.range(3).selectExpr(f"id AS {key}", f"id AS v{key}"))
        for key in df.columns
    ]
    skew = SkewProfile(df, [table.keys for table in tables])
    after_one, after_seven = (
        get_largest_task_share(skew_join(df, lookups, skew))
        for lookups in (tables[-1:], tables)
    )
    assert after_seven == after_one < 0.3


def test_joins_with_common_key_shuffle_input_once(spark, as_if_large):
    df = spark.range(2000).selectExpr("id % 500 AS ip", "id % 3 AS app", "id % 7 AS os")
    tables = [
        KeyedTable(keys, materialize(agg_df))
        for keys, agg_df in build_aggregate_tables(df, FEATURES[:3])
    ]
    plan = get_physical_plan(join_keyed_tables(df, tables))
    assert plan.count("SortMergeJoin") == 3
    assert plan.count("Exchange") == 4


def test_broadcast_threshold_applies_to_total_in_memory_size(spark, configure):
    """Each table takes 24,000 bytes in memory but is much smaller on disk."""
    configure({"spark.sql.autoBroadcastJoinThreshold": 50_000})
    df = spark.range(1000, numPartitions=1).selectExpr("id AS k")
    tables = [
        KeyedTable(["k"], materialize(df.selectExpr("k", f"k + {n} AS v{n}")))
        for n in range(6)
    ]
    joined_df = join_keyed_tables(df, tables)
    assert sorted(joined_df.collect()) == [(k, *range(k, k + 6)) for k in range(1000)]
    assert (
        get_physical_plan(joined_df)
        .partition("Initial Plan")[0]
        .count("BroadcastExchange")
        == 2
    )


def test_null_is_detected_as_hot_key(spark, as_if_large):
    df = spark.range(3000).selectExpr(
        "CASE id % 3 WHEN 0 THEN NULL WHEN 1 THEN -1 ELSE id END AS k"
    )
    hot_keys = SkewProfile(df, [["k"]]).hot(["k"])
    assert {row.k for row in df.filter(hot_keys.holds_row()).collect()} == {None, -1}


def test_key_sets_are_ordered_to_share_sorts():
    key_sets = [("ip",), ("app", "ip"), ("os", "app", "ip"), ("ip", "day")]
    assert most_common_keys(key_sets) == ("ip",)
    assert most_common_keys([("ip",), ("app",)]) == ()
    assert sort_finest_first(["ip"], key_sets) == [
        ("ip", "app", "os"),
        ("ip", "app"),
        ("ip", "day"),
        ("ip",),
    ]


def test_join_task_size_stays_near_configured_rows_per_task(
    spark, as_if_large, configure
):
    configure({ROWS_PER_TASK_KEY: 100})
    df = spark.range(3000, numPartitions=2).selectExpr("id AS k")
    tables = [KeyedTable(["k"], df.selectExpr("k", f"k + {n} AS v{n}")) for n in (1, 2)]
    joined_df = join_keyed_tables(df, tables)
    assert get_largest_task_share(joined_df) < 150 / 3000
    assert sorted(joined_df.collect()) == [(k, k + 1, k + 2) for k in range(3000)]
