from clickloom import Count, Mean, RunningCount, add_features
from clickloom.runtime.session import ROWS_PER_TASK_KEY
from tests import brute_force
from tests.plans import get_physical_plan

FEATURES = [
    RunningCount(("ip", "channel"), "os"),
    Count(("ip", "os")),
    Mean(("ip", "app"), "os"),
]


def get_feature_plan(spark, ip_expr):
    df = spark.range(600).selectExpr(
        "id AS row_id",
        f"{ip_expr} AS ip",
        "id % 2 AS channel",
        "nullif(id % 3, 0) AS os",
        "id % 4 AS app",
    )
    result = add_features(df, FEATURES)
    plan = get_physical_plan(result)
    brute_force.assert_features(
        result, [row.asDict() for row in df.collect()], FEATURES
    )
    return plan


def test_aggregate_and_sequence_features_with_common_key_share_one_shuffle(
    spark, as_if_large, configure
):
    configure({ROWS_PER_TASK_KEY: 100})
    plan = get_feature_plan(spark, "nullif(id % 53, 0)")
    assert plan.count("Exchange") == 1 and "Join" not in plan


def test_does_not_partition_by_low_cardinality_common_key(
    spark, as_if_large, configure
):
    configure({ROWS_PER_TASK_KEY: 100})
    assert "MapInArrow" not in get_feature_plan(spark, "id % 5")
