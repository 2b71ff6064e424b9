"""Shared fixtures for the corpus tests."""

import os

import pytest

from clickloom.llm.queries import TOKENIZER_FILE
from tests.llm import samples


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Edge cases: nulls, empty and long texts, duplicate rows and ids, and conflicting column names."""
    return samples.with_conflicting_columns(
        samples.table(spark, samples.EDGE_CASE_DOCUMENTS)
    )


@pytest.fixture(scope="session")
def no_docs(spark):
    return samples.table(spark, [])


@pytest.fixture(scope="session")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


@pytest.fixture
def many_tasks(configure):
    """Disable AQE partition coalescing and automatic broadcast joins so small shuffles use all partitions."""
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": False,
            "spark.sql.autoBroadcastJoinThreshold": -1,
        }
    )
