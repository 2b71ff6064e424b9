"""Fixtures shared by all tests."""

from __future__ import annotations

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from clickloom.runtime import scratch
from clickloom.runtime.session import MIN_HOT_ROWS_KEY, SESSION_DEFAULTS
from tests import samples


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config(map=SESSION_DEFAULTS)
        .config("spark.ui.showConsoleProgress", "false")
        # The sample clicks span this time zone's DST transition, which must not affect any result.
        .config("spark.sql.session.timeZone", "Europe/Berlin")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test."""
    overridden_keys = set()

    def set_conf(settings: dict) -> None:
        for key, value in settings.items():
            overridden_keys.add(key)
            spark.conf.set(key, value)

    yield set_conf
    for key in overridden_keys:
        spark.conf.unset(key)


@pytest.fixture
def as_if_large(configure):
    """Force large-table code paths on small data: hot keys, many input splits and no broadcast joins."""
    configure(
        {
            MIN_HOT_ROWS_KEY: 5,
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.files.maxPartitionBytes": 16_384,
            "spark.sql.files.openCostInBytes": 256,
        }
    )


@pytest.fixture(params=["small", "large"])
def either_size(request):
    """Parametrize a test over the small-table and large-table code paths."""
    if request.param == "large":
        request.getfixturevalue("as_if_large")


@pytest.fixture
def leaves_no_scratch(spark, monkeypatch, tmp_path):
    """Fail the test if it does not clean up its intermediate tables."""
    scratch_dir = tmp_path / "shared"
    monkeypatch.setattr(scratch, "shared_folder", lambda session: str(scratch_dir))
    yield
    assert not list(scratch_dir.iterdir())


def _data_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"], name))


@pytest.fixture(scope="session")
def small_dir() -> str:
    return _data_folder("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return _data_folder("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory) -> str:
    """Create a data directory with the synthetic tables from `samples`."""
    data_dir = tmp_path_factory.mktemp("awkward")
    samples.write_tables(spark, data_dir, samples.build_all_tables())
    return str(data_dir)


@pytest.fixture(scope="session")
def learnable_dir(spark, tmp_path_factory) -> str:
    """Like `awkward_dir`, with enough labelled clicks to evaluate a model on a holdout set."""
    data_dir = tmp_path_factory.mktemp("learnable")
    samples.write_tables(
        spark, data_dir, samples.build_all_tables(labelled_clicks=8000)
    )
    return str(data_dir)


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    """Create a data directory in which every table is empty."""
    data_dir = tmp_path_factory.mktemp("empty")
    samples.write_tables(spark, data_dir, dict.fromkeys(samples.build_all_tables(), []))
    return str(data_dir)
