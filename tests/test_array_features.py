from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from clickloom import (
    Count,
    DistinctCount,
    Mean,
    NextGap,
    PreviousGap,
    RunningCount,
    Variance,
    add_features,
)
from clickloom.operators import arrays
from clickloom.operators.features import NextValue
from clickloom.plans.click_log import with_calendar
from clickloom.plans.feature_sets import MODEL_FEATURES, OPTIONAL_FEATURES
from clickloom.queries.features import group_count
from clickloom.runtime.session import ROWS_PER_TASK_KEY
from tests import brute_force, samples
from tests.plans import get_largest_task_share, get_physical_plan, get_shuffled_columns


@pytest.fixture
def any_number_of_key_sets(monkeypatch):
    monkeypatch.setattr(arrays, "MIN_KEY_SETS_FOR_ARRAYS", 1)


def test_ip_features_avoid_sort_when_input_spans_multiple_tasks(spark, configure):
    configure({ROWS_PER_TASK_KEY: 100})
    df = with_calendar(samples.labelled(spark, samples.clicks(300, seed=5)))
    assert "Sort" not in get_physical_plan(
        add_features(
            df, [feature for feature in MODEL_FEATURES if "ip" in feature.keys]
        )
    )


def test_array_features_match_brute_force(spark, either_size, configure):
    configure({ROWS_PER_TASK_KEY: 100})
    rows = samples.clicks(300, seed=5)
    features = MODEL_FEATURES + OPTIONAL_FEATURES
    result_df = add_features(with_calendar(samples.labelled(spark, rows)), features)
    assert "MapInArrow" in get_physical_plan(result_df)
    brute_force.assert_features(result_df, brute_force.with_calendar(rows), features)


@pytest.mark.usefixtures("any_number_of_key_sets")
@pytest.mark.parametrize(
    "features",
    [
        [
            NextGap("k", "at"),
            PreviousGap("k", "at", wrap_day=False),
            RunningCount("k", "x"),
            Mean("k", "x"),
        ],
        [
            Variance("k", "x"),
            DistinctCount("k", "x"),
            DistinctCount("k", "k"),
            Count(("k", "x")),
        ],
        [RunningCount((), "x"), Count(()), Variance("k", "x")],
    ],
    ids=["sequences", "totals", "no keys"],
)
def test_arrays_match_windows_on_nulls_and_fractional_seconds(
    spark, as_if_large, configure, features
):
    rows = [
        {
            "row_id": n * 37 % 101 - 2**63 if n else None,
            "k": [1, 1, 1, None, n // 10 + 2, -n][n % 6],
            "x": n % 7 if n % 5 else None,
            "at": (
                datetime(1970, 1, 1) + timedelta(seconds=(n * 7919 % 200 - 99) * 999.7)
                if n % 9
                else None
            ),
        }
        for n in range(101)
    ]
    df = samples.create_dataframe(
        spark, rows, "row_id bigint, k int, x smallint, at timestamp_ntz"
    )
    window_df = add_features(df, features)
    configure({ROWS_PER_TASK_KEY: 50})
    array_df = add_features(df, features)
    assert (
        "MapInArrow" in get_physical_plan(array_df)
        and array_df.dtypes == window_df.dtypes
    )
    sorted_results = (
        sorted(result_df.collect(), key=lambda row: str(row.row_id))
        for result_df in (array_df, window_df)
    )
    for actual, expected in zip(*sorted_results, strict=True):
        assert actual[:4] == expected[:4] and list(
            actual[4:]
        ) == brute_force.approx_values(expected[4:], rel=1e-12)


@pytest.mark.usefixtures("any_number_of_key_sets")
def test_unsupported_features_and_types_fall_back_to_windows(spark, configure):
    configure({ROWS_PER_TASK_KEY: 5})
    df = spark.range(20).selectExpr("id AS row_id", "id % 3 AS k", "id / 2 AS x")
    mean = Mean("k", "x")
    for features in (
        [NextValue("k", "x")],
        [RunningCount("x", "k")],
        [RunningCount("k", "x"), mean],
    ):
        assert "MapInArrow" not in get_physical_plan(add_features(df, features))


@pytest.mark.usefixtures("any_number_of_key_sets")
def test_hot_key_is_split_across_partitions_with_correct_aggregates(
    spark, as_if_large, configure
):
    configure({ROWS_PER_TASK_KEY: 2000})
    df = spark.range(30_000).selectExpr("id AS row_id", "if(id % 2 = 0, -1, id) AS ip")
    result_df = add_features(df, [RunningCount("ip", "ip", alias="n"), Count("ip")])
    assert get_largest_task_share(result_df) < 0.2
    actual = (
        result_df.filter("ip = -1")
        .agg(F.count_distinct("n"), F.max("n"), F.collect_set("ip_count"))
        .first()
    )
    assert tuple(actual) == (15_000, 14_999, [15_000])


def test_counts_shuffle_only_required_columns(spark, configure, awkward_dir):
    configure({ROWS_PER_TASK_KEY: 100})
    counts_df = group_count(spark, awkward_dir)
    assert "MapInArrow" in get_physical_plan(counts_df)
    assert get_shuffled_columns(counts_df) & {
        "ip",
        "click_time",
        "click_id",
        "minute",
    } == {"ip"}
