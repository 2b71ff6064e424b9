import pytest

from clickloom import Count, DistinctCount, NextGap, RunningCount
from clickloom.plans.feature_sets import FeatureSet
from clickloom.plans.matrix import LogSlice
from clickloom.plans.splits import RowRange
from tests import brute_force, samples

ROWS = brute_force.with_calendar(samples.clicks(150, seed=1))
COUNT, DISTINCT, GAP, RUNNING = FEATURES = [
    Count(("ip", "app")),
    DistinctCount("ip", "os"),
    NextGap("ip"),
    RunningCount("app", "os"),
]


@pytest.fixture
def clicks(spark):
    return samples.labelled(spark, ROWS)


def get_file_mtimes(directory):
    return {
        path: path.stat().st_mtime_ns for path in directory.rglob("*") if path.is_file()
    }


def test_row_ranges_reuse_full_dataset_aggregates(spark, clicks, tmp_path):
    feature_set = FeatureSet([GAP, COUNT], ["app"])
    unlabelled_df = samples.create_unlabelled_clicks(spark, ROWS[:10])
    LogSlice(clicks, unlabelled_df, RowRange(0, 50)).stored_matrix(
        str(tmp_path), "all", feature_set
    )
    initial_mtimes = get_file_mtimes(tmp_path / "all")
    LogSlice(clicks, unlabelled_df, RowRange(50)).stored_matrix(
        str(tmp_path), "all", feature_set
    )
    LogSlice(clicks, unlabelled_df, RowRange(5, 5)).stored_matrix(
        str(tmp_path), "range", feature_set
    )
    assert get_file_mtimes(tmp_path / "all") == initial_mtimes
    assert {str(path.relative_to(tmp_path)) for path in tmp_path.glob("*/*")} == {
        "all/ip_app_count",
        "0_50/by_row",
        "50_150/by_row",
        "5_10/by_row",
        "5_10/ip_app_count",
    }
