"""End-to-end tests that run the jobs through the CLI."""

import csv
import gzip
import json
import logging

import pytest

from clickloom import BoostedModel
from clickloom.cli import main
from clickloom.runtime import files
from clickloom.schema import UNLABELLED_COLUMNS
from tests import brute_force, samples
from tests.sql_check import assert_higher_on_converting_apps

TABLES = samples.build_all_tables()
TRAIN = sorted(TABLES["train_clicks"], key=lambda row: row["row_id"])
TEST = sorted(TABLES["test_clicks"], key=lambda row: row["row_id"])
TEMPLATE = TABLES["score_template"]


def write_csv(path, columns, rows, line_end="\r\n"):
    with open(path, "w", newline="") as file:
        writer = csv.DictWriter(
            file, columns, extrasaction="ignore", lineterminator=line_end
        )
        writer.writeheader()
        writer.writerows(rows)
    return str(path)


def read_scores(text):
    header, *lines = text.splitlines()
    assert header == "click_id,is_attributed"
    return {
        int(click_id): float(score)
        for click_id, score in (line.split(",") for line in lines)
    }


@pytest.fixture
def inputs(spark, tmp_path):
    train_path = write_csv(tmp_path / "train.csv", samples.HEADER.split(","), TRAIN)
    test_path = write_csv(tmp_path / "test.csv", UNLABELLED_COLUMNS, TEST)
    return [
        "--train",
        train_path,
        "--test",
        test_path,
        "--single-file",
        "--rounds",
        "4",
    ]


@pytest.mark.usefixtures("leaves_no_scratch")
def test_score_job_writes_all_outputs_and_reuses_saved_artifacts(
    spark, inputs, tmp_path, awkward_dir, caplog
):
    command = [
        "score",
        *inputs,
        "--features",
        str(tmp_path / "store"),
        "--progress",
        str(tmp_path / "fit"),
    ]
    main([*command, "--output", str(tmp_path / "out")])

    report = json.loads((tmp_path / "out/report.json").read_text())
    assert report["sizes"] == {"train": 536, "valid": 64, "test": 150}
    assert (
        len(report["feature_maxima"]) == 24
        and report["feature_maxima"]["ip_day_by_hour_countuniq"] == 24
    )
    assert [set(entry) for entry in report["auc_by_round"]] == [{"train", "valid"}] * 4
    assert (
        report["valid_auc"] == report["auc_by_round"][report["best_round"] - 1]["valid"]
    )
    assert [entry["gain_rank"] for entry in report["importances"]] == list(range(1, 34))
    assert (
        len(BoostedModel.load(spark, str(tmp_path / "out/model_all")).rounds)
        == report["best_round"]
    )
    for name in ("sub.csv.gz", "sub_all.csv.gz"):
        scores = read_scores(
            gzip.decompress((tmp_path / "out" / name).read_bytes()).decode()
        )
        assert list(scores) == [row["click_id"] for row in TEST]
        assert_higher_on_converting_apps(scores, awkward_dir)

    with pytest.raises(FileExistsError):
        main([*command, "--output", str(tmp_path / "out")])
    feature_store_paths = sorted((tmp_path / "store").rglob("*"))
    caplog.clear()
    with caplog.at_level(logging.INFO, logger="clickloom"):
        main([*command, "--output", str(tmp_path / "again")])
    assert sorted((tmp_path / "store").rglob("*")) == feature_store_paths
    assert "best round" in caplog.text and "completed round" not in caplog.text
    assert (tmp_path / "again/sub.csv.gz").read_bytes() == (
        tmp_path / "out/sub.csv.gz"
    ).read_bytes()

    path_args = [
        "--features",
        str(tmp_path / "store"),
        "--model",
        str(tmp_path / "out/model_all"),
    ]
    main(
        [
            "predict",
            *inputs[:-2],
            *path_args,
            "--output",
            str(tmp_path / "later.csv.gz"),
        ]
    )
    assert (tmp_path / "later.csv.gz").read_bytes() == (
        tmp_path / "out/sub_all.csv.gz"
    ).read_bytes()

    landing_dir = samples.write_files(
        tmp_path / "delivered", {"b.csv": [samples.HEADER, samples.VALID_LINE, "7,3"]}
    )
    write_csv(
        tmp_path / "delivered/_a.csv", samples.HEADER.split(","), TEST, line_end="\n"
    )
    history_args = ["--history", f"{awkward_dir}/train_clicks.parquet"]
    main(
        [
            "evaluate",
            landing_dir,
            *path_args[2:],
            *history_args,
            "--output",
            str(tmp_path / "checked"),
        ]
    )
    scores_pdf = (
        spark.read.parquet(str(tmp_path / "checked/scores"))
        .toPandas()
        .sort_values("row_id")
    )
    assert list(scores_pdf.is_attributed) == [row["is_attributed"] for row in TEST] + [
        0
    ]
    for subset_pdf, auc_col in [
        (scores_pdf, "delivery_auc"),
        (scores_pdf[:-1], "file_auc"),
    ]:
        assert subset_pdf[auc_col].to_numpy() == pytest.approx(
            brute_force.auc(list(subset_pdf.score), list(subset_pdf.is_attributed))
        )
    assert (
        scores_pdf.file_auc.isna().sum()
        == spark.read.parquet(str(tmp_path / "checked/quarantine")).count()
        == 1
    )


def test_trial_run_uses_row_range_and_recovers_from_interrupted_publish(
    inputs, tmp_path, monkeypatch
):
    trial_args = [
        "--skip",
        "100",
        "--take",
        "400",
        "--valid-rows",
        "90",
        "--test-rows",
        "20",
        "--rounds",
        "1",
    ]
    path_args = [
        "--features",
        str(tmp_path / "store"),
        "--output",
        str(tmp_path / "out"),
    ]
    command = [
        "score",
        *inputs,
        *trial_args,
        *path_args,
        "--aggregates",
        "range",
        "--feature-set",
        "short_calendar",
    ]
    original_publish = files.publish

    def interrupt_after_first_output(spark, staging_path, target_path):
        original_publish(spark, staging_path, target_path)
        if target_path.endswith("out/model"):
            raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(files, "publish", interrupt_after_first_output)
        main(command)
    main(command)
    scores = read_scores(
        gzip.decompress((tmp_path / "out/sub_all.csv.gz").read_bytes()).decode()
    )
    assert list(scores) == [row["click_id"] for row in TEST[:20]]
    report = json.loads((tmp_path / "out/report.json").read_text())
    assert report["sizes"] == {"train": 310, "valid": 90, "test": 20}
    assert len(report["importances"]) == 30
    assert [path.name for path in (tmp_path / "store").iterdir()] == ["100_500"]


@pytest.mark.parametrize("kind", ["categorical", "numeric"])
def test_baseline_populates_score_template(inputs, tmp_path, awkward_dir, kind):
    template_path = write_csv(
        tmp_path / "template.csv", ["click_id", "is_attributed"], TEMPLATE
    )
    main(
        [
            "baseline",
            kind,
            *inputs,
            "--template",
            template_path,
            "--output",
            str(tmp_path / "out.csv"),
        ]
    )
    scores = read_scores((tmp_path / "out.csv").read_text())
    assert list(scores) == sorted(scores)
    assert_higher_on_converting_apps(scores, awkward_dir)
    hot_key_clicks = [row for row in TEST if row.items() >= samples.HOT_IDS.items()]
    hour_score_pairs = {
        (row["click_time"].hour, scores[row["click_id"]]) for row in hot_key_clicks
    }
    assert len(hour_score_pairs) == len(dict(hour_score_pairs))


def test_ingestion_streaming_and_analysis_run_from_cli(spark, tmp_path, awkward_dir):
    landing_dir = samples.write_files(
        tmp_path / "in", {"f.csv": [samples.HEADER, samples.VALID_LINE, "7,3"]}
    )
    main(
        [
            "ingest",
            landing_dir,
            "--table",
            str(tmp_path / "good"),
            "--quarantine",
            str(tmp_path / "bad"),
        ]
    )
    main(["watch", landing_dir, "--root", str(tmp_path / "stream")])
    main(
        [
            "analyse",
            "clicks.holdout_split",
            awkward_dir,
            "--output",
            str(tmp_path / "split"),
        ]
    )
    main(
        [
            "stream",
            "ip_variety",
            f"{awkward_dir}/train_clicks.parquet",
            "--root",
            str(tmp_path / "ips"),
        ]
    )
    outputs = [
        "good",
        "bad",
        "stream/tables/data/*/clicks",
        "split",
        "ips/tables/data/*/groups",
    ]
    assert [spark.read.parquet(str(tmp_path / name)).count() for name in outputs] == [
        1,
        1,
        1,
        600,
        26,
    ]
    with pytest.raises(SystemExit):
        main(["analyse", "clicks.nothing", awkward_dir])


def test_analyse_accepts_rounds_option(spark, tmp_path, awkward_dir):
    main(
        [
            "analyse",
            "models.eval_history",
            awkward_dir,
            "--rounds",
            "1",
            "--output",
            str(tmp_path / "out"),
        ]
    )
    assert (
        spark.read.parquet(str(tmp_path / "out"))
        .select("round_no", "round_limit")
        .collect()
        == [(1, 1)] * 2
    )
