import os

import pytest
from pyspark.errors import StreamingQueryException

from clickloom import Count, DistinctCount
from clickloom.operators.features import names
from clickloom.operators.lookups import join_keyed_tables
from clickloom.streaming.aggregates import LiveAggregates
from clickloom.streaming.ingest import ClickIngest, watch_files
from tests import brute_force, samples

ROWS = brute_force.with_calendar(samples.clicks(180, seed=7))
BATCHES = [ROWS[:70], ROWS[70:71], ROWS[71:]]


def run_with_injected_failures(job, stream):
    """Fail the job once before and once after its next micro-batch is applied, then run it to completion."""
    original_apply = job.apply
    for fail_after_apply in (False, True):

        def failing_apply(batch_df, label, fail_after_apply=fail_after_apply):
            if fail_after_apply:
                original_apply(batch_df, label)
            raise RuntimeError("made-up crash")

        job.apply = failing_apply
        with pytest.raises(StreamingQueryException, match="made-up crash"):
            job.catch_up(stream)
    job.apply = original_apply
    job.catch_up(stream)


@pytest.fixture
def root(tmp_path):
    return str(tmp_path / "job")


def test_rejects_aggregates_with_incompatible_state(spark, root):
    with pytest.raises(ValueError):
        LiveAggregates(spark, root, [Count("ip"), DistinctCount("ip", "os")])


def test_ingests_each_file_exactly_once(spark, tmp_path, root):
    files = list(samples.INPUT_FILES.items())
    landing_dir = samples.write_files(tmp_path / "landing", dict(files[2:]))
    ClickIngest(spark, root).catch_up(watch_files(spark, landing_dir))
    samples.write_files(tmp_path / "landing", dict(files[:2]))
    job = ClickIngest(spark, root)
    run_with_injected_failures(job, watch_files(spark, landing_dir))
    assert sorted(map(tuple, job.file_report().collect())) == [
        ("Reordered.csv", 2, 0, 1),
        ("a long+odd 100%.csv", 1500, 0, 1500),
        ("damaged.csv", 3, len(samples.MALFORMED_LINES), 0),
        ("empty_header.csv", 0, 3, 0),
        ("only_header.csv", 0, 0, 0),
        ("é_capitals.csv", 0, 1, 0),
    ]


@pytest.fixture
def history(spark):
    return samples.labelled(spark, samples.clicks(500, seed=8))
