import math
from datetime import datetime

import pytest
from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st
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
from clickloom.operators.features import names
from clickloom.operators.past_only import add_past_features
from clickloom.operators.positions import with_tiebreaker
from clickloom.plans.click_log import (
    union_clicks,
    read_log,
    with_calendar,
    with_features,
)
from clickloom.plans.feature_sets import MODEL_FEATURES, OPTIONAL_FEATURES
from clickloom.plans.matrix import feature_matrix
from tests import brute_force, samples
from tests.plans import get_largest_task_share, get_physical_plan

# Inputs: ip, click time. Expected per ip: next gap, elapsed next gap, previous gap, running count, hour variance.
WORKED_EXAMPLE = [
    (1, "2017-11-06 14:00:00", 0, 0, None, 0, 0.3),
    (1, "2017-11-06 14:00:00", 5410, 5410, 0, 1, 0.3),
    (2, "2017-11-06 14:00:03", 86395, -5, None, 0, 28.25),
    (1, "2017-11-06 15:30:10", 5, 86405, 5410, 2, 0.3),
    (2, "2017-11-06 13:59:58", 7202, 93602, 86395, 1, 28.25),
    (3, "2017-11-06 23:59:59", None, None, None, 0, None),
    (1, "2017-11-07 15:30:15", 0, 86400, 5, 3, 0.3),
    (2, "2017-11-07 16:00:00", 43201, 388801, 7202, 2, 28.25),
    (1, "2017-11-08 15:30:15", None, None, 0, 4, 0.3),
    (4, "2017-11-12 04:00:00", None, None, None, 0, None),
    (2, "2017-11-12 04:00:01", None, None, 43201, 3, 28.25),
]


@pytest.mark.parametrize("first_row_id", [0, -(2**63), 2**63 - 8])
def test_worked_example_across_train_and_test_tables(spark, first_row_id):
    row_ids = [*range(first_row_id, first_row_id + 8), -2, -1, 0]
    rows = [
        {"row_id": row_id, "ip": ip, "click_time": datetime.fromisoformat(timestamp)}
        for row_id, (ip, timestamp, *_) in zip(row_ids, WORKED_EXAMPLE)
    ]
    log_df = union_clicks(
        samples.labelled(spark, rows[:8]),
        samples.create_unlabelled_clicks(spark, rows[8:]),
    )
    elapsed = NextGap("ip", wrap_day=False, alias="elapsed")
    features = [
        NextGap("ip"),
        elapsed,
        PreviousGap("ip"),
        RunningCount("ip", "os"),
        Variance("ip", "hour"),
    ]
    result_df = (
        with_features(log_df, features)
        .orderBy(F.desc("source"), "row_id")
        .select(names(features))
    )
    assert [tuple(row) for row in result_df.collect()] == [
        pytest.approx(row[2:]) for row in WORKED_EXAMPLE
    ]


def test_all_standard_features_match_brute_force(spark, either_size):
    rows = samples.clicks(300, seed=5)
    features = MODEL_FEATURES + OPTIONAL_FEATURES
    result_df = add_features(with_calendar(samples.labelled(spark, rows)), features)
    brute_force.assert_features(result_df, brute_force.with_calendar(rows), features)


columns = st.sampled_from(["ip", "app", "device", "os", "hour"])
key_sets = st.lists(columns, min_size=1, max_size=3, unique=True)
any_feature = st.one_of(
    *(
        st.builds(feature_cls, key_sets)
        for feature_cls in (Count, NextGap, PreviousGap)
    ),
    *(
        st.builds(feature_cls, key_sets, columns)
        for feature_cls in (DistinctCount, Mean, Variance, RunningCount)
    ),
)


@settings(
    max_examples=12,
    deadline=None,
    derandomize=True,
    phases=[Phase.generate],
    suppress_health_check=[HealthCheck.function_scoped_fixture],
)
@given(features=st.lists(any_feature, min_size=3, max_size=7), seed=st.integers(0, 99))
def test_random_feature_combinations_match_brute_force(
    spark, as_if_large, features, seed
):
    rows = samples.clicks(150, seed)
    result_df = add_features(with_calendar(samples.labelled(spark, rows)), features)
    brute_force.assert_features(result_df, brute_force.with_calendar(rows), features)


def test_past_features_match_brute_force_over_expanding_window(spark, either_size):
    rows = samples.clicks(200, seed=6)
    features = [
        Count("app"),
        DistinctCount("ip", "os"),
        Mean("ip", "os"),
        Variance("app", "ip"),
    ]
    actual = (
        add_past_features(samples.labelled(spark, rows), features)
        .orderBy("row_id")
        .collect()
    )
    ordered_rows = brute_force.with_calendar(rows)
    for feature in features:
        expected = [
            brute_force.feature_value(ordered_rows[: i + 1], i, feature)
            for i in range(len(rows))
        ]
        assert [
            row[f"{feature.name}_past"] for row in actual
        ] == brute_force.approx_values(expected, rel=1e-12)


def test_aggregates_skip_nan_but_not_infinity(spark):
    values = {
        "nan": [math.nan, 1.0, None],
        "one": [math.inf, 1.0],
        "both": [math.inf, -math.inf],
    }
    df = samples.create_dataframe(
        spark,
        [{"k": k, "x": x} for k in values for x in values[k]],
        "k string, x double",
    )
    result_df = add_features(df, [Mean("k", "x"), Variance("k", "x")])
    actual = {row.k: str(row[2:]) for row in result_df.collect()}
    assert actual == {"nan": "(1.0, None)", "one": "(inf, nan)", "both": "(nan, nan)"}


def test_feature_names_preserve_key_order():
    assert Count(("os", "ip")).name == "os_ip_count"
    assert NextGap(("ip", "os"), "ts").name == "ip_os_nextClick"
    assert DistinctCount(("ip", "day"), "hour").name == "ip_day_by_hour_countuniq"
    assert Mean("ip", "hour", alias="usual_hour").name == "usual_hour"


def test_invalid_feature_definitions_are_rejected(spark):
    with pytest.raises(ValueError, match="repeated"):
        Count(("ip", "ip"))
    with pytest.raises(ValueError, match="needs a value"):
        Variance("ip")
    with pytest.raises(ValueError, match="already"):
        add_features(samples.labelled(spark, []), [Count("ip", alias="app")])
    with pytest.raises(ValueError, match="same name"):
        add_features(
            samples.labelled(spark, []), [NextGap("ip"), NextGap("ip", wrap_day=False)]
        )
    with pytest.raises(TypeError, match="whole numbers"):
        add_past_features(
            samples.create_dataframe(spark, [], "row_id int, k int, x double"),
            [Mean("k", "x")],
        )


@pytest.fixture
def one_hot_key(spark, as_if_large, configure):
    """Return 60,000 rows, a third sharing one key, with row IDs clustered in a narrow part of their range."""
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    id_col = F.col("id")
    return spark.range(60_000, numPartitions=16).select(
        F.when(id_col == 0, -(2**60)).otherwise(id_col).alias("row_id"),
        F.when(id_col % 3 == 0, -1).otherwise(id_col % 5000).alias("ip"),
        F.lit(1).alias("app"),
        F.lit("2024-01-01").cast("timestamp_ntz").alias("click_time"),
    )


@pytest.mark.parametrize(
    "features",
    [
        [NextGap("ip"), RunningCount(("ip", "app"), "app")],
        [Count("ip")],
        [DistinctCount("ip", "app"), Count(("ip", "app")), PreviousGap("ip")],
    ],
    ids=["sequences", "joined", "mixed"],
)
def test_hot_key_is_split_across_tasks(one_hot_key, features):
    assert get_largest_task_share(add_features(one_hot_key, features)) < 0.25


def test_duplicate_rows_are_split_across_tasks(one_hot_key):
    duplicates_df = with_tiebreaker(
        one_hot_key.withColumn("row_id", F.col("ip")), "copy"
    )
    result_df = add_features(
        duplicates_df, [RunningCount("ip", "app", alias="n")], ["row_id", "copy"]
    )
    assert get_largest_task_share(result_df) < 0.25
    assert tuple(
        result_df.filter("ip = -1").agg(F.count_distinct("n"), F.max("n")).first()
    ) == (20_000, 19_999)


@pytest.mark.parametrize("row_count", [10_000, 40_000])
def test_task_size_stays_bounded_as_row_count_grows(spark, configure, row_count):
    configure({"spark.clickloom.rowsPerTask": 1000})
    df = spark.range(row_count).selectExpr(
        "id AS row_id", "id DIV 4 AS ip", "id % 2 AS app"
    )
    result_df = add_features(df, [Count(("ip", "app")), DistinctCount("ip", "app")])
    assert get_largest_task_share(result_df) * row_count < 1500
    assert result_df.groupBy(result_df.columns[3:]).count().collect() == [
        (2, 2, row_count)
    ]


def test_ip_features_are_added_after_last_shuffle(spark):
    df = with_calendar(samples.labelled(spark, samples.clicks(20, seed=5)))
    plan = get_physical_plan(add_features(df, MODEL_FEATURES)).splitlines()
    last_shuffle, first_shuffle = (
        line for line in plan if "REPARTITION_BY_COL" in line
    )
    assert (
        "hashpartitioning(ip#" in last_shuffle
        and "hashpartitioning(device#" in first_shuffle
    )


def test_feature_matrix_repartitions_twice_without_python_udfs(spark, small_dir):
    plan = get_physical_plan(feature_matrix(read_log(spark, small_dir)))
    assert plan.count("REPARTITION_BY_COL") == 2
    assert plan.count("- Sort ") <= 11
    for unwanted in ("SortMergeJoin", "SinglePartition", "Python", "attributed_time"):
        assert unwanted not in plan
