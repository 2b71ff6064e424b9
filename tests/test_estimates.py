import math

import numpy as np
import pytest

from clickloom.operators.features import names
from clickloom.operators.sketches import CountMinSketch, heavy_groups
from clickloom.plans.feature_sets import MODEL_FEATURES
from clickloom.queries import estimates
from clickloom.queries.features import FEATURE_MATRIX_SQL
from tests.sql_check import run_sql


@pytest.fixture(scope="module", params=["medium_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def matrix(data_dir):
    return run_sql(FEATURE_MATRIX_SQL, data_dir).to_pandas()


def test_approx_distinct_counts_are_within_tolerance(spark, data_dir, matrix):
    exact = {}
    for keys in (["app"], ["channel"], ["app", "channel"], ["device", "os"]):
        for key_values, ips in matrix.groupby(keys)["ip"]:
            group = "_".join(str(int(value)) for value in key_values)
            exact["_".join([*keys, "by_ip_countuniq"]), group] = len(ips), ips.nunique()
    actual = {
        row[:2]: row[2:]
        for row in estimates.approx_distinct_features(spark, data_dir).collect()
    }
    assert actual.keys() == exact.keys()
    for group, (clicks, ips) in exact.items():
        assert actual[group] == (
            clicks,
            pytest.approx(ips, rel=0.05, abs=2 if ips else 0),
        )


def test_approx_counts_never_underestimate_and_rarely_exceed_error_bound(
    spark, data_dir, matrix
):
    actual = estimates.approx_count_features(spark, data_dir).toPandas()
    exact = matrix[matrix.source == "test"].set_index("click_id").ip_app_count
    actual["exact"] = actual.click_id.map(exact)
    assert len(actual) == len(exact)
    assert actual.estimate.isna().equals(actual.exact.isna())
    pairs = actual.dropna().drop_duplicates(["ip", "app"])
    errors = pairs.estimate - pairs.exact
    assert errors.min() >= 0
    assert (errors <= math.ceil(0.0001 * len(matrix))).mean() >= 0.99


def test_bin_edges_are_observed_values_near_target_quantiles(spark, data_dir, matrix):
    actual = (
        estimates.approx_feature_bins(spark, data_dir).toPandas().sort_values("edge_no")
    )
    for feature in names(MODEL_FEATURES):
        values = np.sort(
            matrix.loc[matrix.source == "train", feature].dropna().to_numpy(dtype=float)
        )
        bins = actual[actual.feature == feature]
        assert list(bins.edge_no) == list(range(1, 100))
        assert bins.edge.is_monotonic_increasing and set(bins.filled) == {len(values)}
        lower_rank, upper_rank = (
            np.searchsorted(values, bins.edge + eps) / len(values)
            for eps in (-1e-9, 1e-9)
        )
        assert (lower_rank < upper_rank).all()
        assert (lower_rank <= bins.edge_no / 100 + 0.005).all() and (
            upper_rank >= bins.edge_no / 100 - 0.005
        ).all()


def test_sketch_size_is_bounded_for_high_cardinality_keys(spark):
    sketch = CountMinSketch.build(spark.range(50_000), ["id"], error=0.01, doubt=0.05)
    assert sketch.counters.count() == sketch.width * sketch.depth == 272 * 3


def test_heavy_hitter_threshold_is_inclusive(spark):
    key_expr = "CASE WHEN id < 700 THEN -1 WHEN id < 1399 THEN -2 ELSE id END AS k"
    df = spark.range(10_000).selectExpr(key_expr)
    assert dict(heavy_groups(df, ["k"], share=0.07).collect()) == {-1: 700}
