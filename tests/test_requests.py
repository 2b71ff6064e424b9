import logging

import pytest

from clickloom import Count, DistinctCount, Mean, NextGap, PreviousGap, Variance
from clickloom.operators.features import names
from clickloom.plans.requests import validate_requests
from clickloom.queries.features import requested_features
from clickloom.queries.sql_parts import LOG_CTE, feature_columns_sql, unpivot_sql
from clickloom.sources.tables import SCHEMAS, read_table
from tests.samples import create_dataframe
from tests.sql_check import assert_matches_sql

REQUESTS = [
    ("count", ["ip", "app"], None, None),
    ("count", ["ip", "app"], "ignored", None),
    ("count", ["app", "ip"], None, None),
    ("nextClick", ["ip"], "hour", None),
    ("mean", ["os"], "dayofweek", None),
    ("Count", ["ip"], None, "unknown kind"),
    (None, ["ip"], None, "unknown kind"),
    ("count", [], None, "no keys"),
    ("count", None, None, "no keys"),
    ("count", ["ip", None], None, "unusable key"),
    ("count", ["IP"], None, "unusable key"),
    ("count", ["ip", "ip"], None, "repeated key"),
    ("cumcount", ["ip"], None, "missing or unusable value column"),
    ("mean", ["ip"], "is_attributed", "missing or unusable value column"),
]


def build_feature_values_sql(features):
    return f"""
    WITH {LOG_CTE}, wide AS (SELECT source, row_id, {feature_columns_sql(features)} FROM log)
    SELECT source, row_id, feature, value AS feature_value
    FROM ({unpivot_sql(names(features), "source, row_id", "wide")})"""


def test_requests_are_deduplicated_or_skipped_with_reason(spark):
    rows = [
        {
            "request_id": request_id,
            "feature_kind": kind,
            "group_cols": keys,
            "counted": value_col,
        }
        for request_id, (kind, keys, value_col, _) in enumerate(REQUESTS)
    ]
    features, skipped_df = validate_requests(
        create_dataframe(spark, rows, SCHEMAS["feature_requests"])
    )
    assert features == [
        Count(("app", "ip")),
        Count(("ip", "app")),
        NextGap("ip"),
        Mean("os", "dayofweek"),
    ]
    assert dict(skipped_df.collect()) == {
        i: request[3] for i, request in enumerate(REQUESTS) if request[3]
    }


@pytest.mark.usefixtures("as_if_large")
def test_edge_case_requests_are_computed_and_invalid_ones_logged(
    spark, awkward_dir, caplog
):
    expected_features = [
        Variance("app", "ip"),
        DistinctCount("os", "os"),
        PreviousGap(("hour", "os")),
    ]
    with caplog.at_level(logging.WARNING):
        assert_matches_sql(
            requested_features(spark, awkward_dir),
            build_feature_values_sql(expected_features),
            awkward_dir,
        )
    assert caplog.messages == [
        "skipped feature request 4: missing or unusable value column"
    ]


def test_requested_features_match_sql(spark, small_dir):
    expected_features = validate_requests(
        read_table(spark, small_dir, "feature_requests")
    ).features
    assert_matches_sql(
        requested_features(spark, small_dir),
        build_feature_values_sql(expected_features),
        small_dir,
    )


def test_empty_requests_return_empty_dataframe(spark, empty_dir):
    result_df = requested_features(spark, empty_dir)
    assert result_df.dtypes[2:] == [("feature", "string"), ("feature_value", "double")]
    assert result_df.isEmpty()
