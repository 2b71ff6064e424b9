"""Compare Spark results with DuckDB reference queries over the same data directory."""

from __future__ import annotations

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from clickloom.sources.tables import SCHEMAS


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query with the tables in `data_dir` registered as views."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        if path.exists():
            pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{pattern}')"
            )
    return pa.table(connection.sql(sql))


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order. Floats use a tolerance."""
    assert [(field.name, field.type) for field in actual.schema] == [
        (field.name, field.type) for field in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    fields = sorted(actual.schema, key=lambda field: pa.types.is_floating(field.type))
    sort_keys = [(field.name, "ascending") for field in fields]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for field in fields:
        actual_col = actual[field.name]
        expected_col = expected[field.name]
        if pa.types.is_floating(field.type):
            assert actual_col.is_null().equals(
                expected_col.is_null()
            ), f"nulls differ in {field.name}"
            tolerance = 1e-9 if field.type == pa.float64() else 1e-6
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=tolerance,
                atol=1e-10,
                err_msg=field.name,
            )
        elif not actual_col.equals(expected_col):
            pairs = zip(actual_col.to_pylist(), expected_col.to_pylist())
            raise AssertionError(
                f"{field.name}: {next(pair for pair in pairs if pair[0] != pair[1])}"
            )


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the Spark result matches the result of the DuckDB query."""
    assert_same_rows(result_df.toArrow(), run_sql(sql, data_dir))


def assert_higher_on_converting_apps(scores: dict[int, float], data_dir: str) -> None:
    """Assert that apps with above-average conversion rates have a higher mean score.

    Also check that every test click has a score between 0 and 1.
    """
    clicks = run_sql(
        """
        SELECT click_id, coalesce(
          (SELECT avg(is_attributed) FROM train_clicks WHERE app = test_clicks.app)
            > (SELECT avg(is_attributed) FROM train_clicks), false) AS converts
        FROM test_clicks""",
        data_dir,
    ).to_pandas()
    assert sorted(scores) == sorted(clicks.click_id)
    click_scores = clicks.click_id.map(scores)
    assert click_scores.between(0, 1).all()
    assert click_scores[clicks.converts].mean() > click_scores[~clicks.converts].mean()
