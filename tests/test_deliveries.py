from datetime import datetime

import pytest

from clickloom.queries.file_checks import csv_reject_report, csv_schema_inference
from clickloom.runtime import files
from clickloom.sources.deliveries import ingest
from clickloom.sources.lines import DataLines
from clickloom.streaming.ingest import ClickIngest, watch_files
from tests.samples import (
    MALFORMED_LINES,
    INPUT_FILES,
    SPECIAL_NAME_FILES,
    VALID_LINE,
    HEADER,
    write_files,
)


def test_ingest_parses_valid_lines_in_order_and_quarantines_malformed_lines(
    spark, tmp_path, either_size
):
    input_dir = write_files(tmp_path / "in", INPUT_FILES)
    clicks_df = ingest(
        spark, input_dir, str(tmp_path / "clicks"), str(tmp_path / "bad")
    )
    clicks = clicks_df.orderBy("row_id").collect()

    assert [row.row_id for row in clicks] == list(range(2 + 1500 + 3))
    assert clicks[0][1:] == ("Reordered.csv", 1, 2, 3, 4, 5, datetime(2024, 4, 1), 1)
    assert [row[1:3] for row in clicks[2:-3]] == [
        ("a long+odd 100%.csv", ip) for ip in range(1500)
    ]
    assert clicks[-1][2:] == (
        4_294_967_295,
        None,
        None,
        None,
        65_535,
        datetime(2024, 3, 31, 2, 30),
        0,
    )

    rejects = spark.read.parquet(str(tmp_path / "bad")).collect()
    assert all(
        INPUT_FILES[row.file_name][row.line_no - 1] == row.line_text for row in rejects
    )
    assert {
        row.line_text: row.reason for row in rejects if row.file_name == "damaged.csv"
    } == MALFORMED_LINES
    other_rejects = sorted(
        (row.file_name, row.reason) for row in rejects if row.file_name != "damaged.csv"
    )
    assert other_rejects == [("empty_header.csv", "header")] * 3 + [
        ("é_capitals.csv", "header")
    ]


def test_loaders_and_reject_report_agree_on_special_file_names(
    spark, tmp_path, awkward_dir
):
    input_dir = write_files(
        tmp_path / "in",
        SPECIAL_NAME_FILES | {"_SUCCESS": ["a", "b"], "c._COPYING_": ["a", "b"]},
    )
    reported_rejects = sorted(
        row
        for row in csv_reject_report(spark, awkward_dir).collect()
        if row[0] in SPECIAL_NAME_FILES
    )
    assert [row.reason for row in reported_rejects] == [
        "field_count",
        "field_count",
        "header",
    ]

    batch_df = ingest(spark, input_dir, str(tmp_path / "clicks"), str(tmp_path / "bad"))
    job = ClickIngest(spark, str(tmp_path / "stream"))
    for _ in range(2):
        job.catch_up(watch_files(spark, input_dir))
    for clicks_df, rejects_df in [
        (batch_df, spark.read.parquet(str(tmp_path / "bad"))),
        (job.clicks(), job.quarantine()),
    ]:
        assert sorted(row.file_name for row in clicks_df.collect()) == [
            ".x.csv",
            ".x.csv",
            "[a]{b,c}*.csv",
            "_late.csv",
        ]
        assert sorted(rejects_df.collect()) == reported_rejects
    expected_lines = [
        (name, line)
        for name in sorted(SPECIAL_NAME_FILES)
        for line in SPECIAL_NAME_FILES[name][1:]
    ]
    assert [
        row[1:] for row in sorted(DataLines(spark, input_dir).between().collect())
    ] == expected_lines


@pytest.mark.parametrize("stop_at", ["clicks", "bad", "_published.json"])
def test_retry_completes_interrupted_publish(spark, tmp_path, monkeypatch, stop_at):
    input_dir = write_files(tmp_path / "in", {"f.csv": [HEADER, VALID_LINE, "7,3"]})
    output_paths = [str(tmp_path / "clicks"), str(tmp_path / "bad")]
    original_publish = files.publish

    def publish_or_interrupt(spark, staging_path, target):
        if target.endswith(f"/{stop_at}"):
            raise KeyboardInterrupt
        original_publish(spark, staging_path, target)

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(files, "publish", publish_or_interrupt)
        ingest(spark, input_dir, *output_paths)
    ingest(spark, input_dir, *output_paths)
    assert [spark.read.parquet(path).count() for path in output_paths] == [1, 1]
    with pytest.raises(FileExistsError):
        ingest(spark, input_dir, *output_paths)


def test_ingest_supports_custom_line_separator(spark, tmp_path):
    input_dir = write_files(
        tmp_path / "in", {"f.csv": [HEADER, VALID_LINE]}, line_end="\r\n"
    )
    assert (
        ingest(
            spark, input_dir, str(tmp_path / "clicks"), str(tmp_path / "bad"), "\r\n"
        ).count()
        == 1
    )


def test_single_nonconforming_value_widens_inferred_type(spark, awkward_dir):
    schema_df = csv_schema_inference(spark, awkward_dir).filter(
        "file_name = 'Reordered.csv'"
    )
    actual = [row[2:] for row in schema_df.orderBy("column_index").collect()]
    assert actual[:2] == [("click_time", "time", 2), ("bid", "decimal", 2)]
    assert actual[-3:] == [
        ("ip", "integer", 2),
        ("ip", "text", 2),
        ("note", "empty", 0),
    ]
