"""Test the model queries' holdout performance and reported metrics on synthetic clicks with edge cases."""

from datetime import date

import numpy as np
import pytest
from clickloom.queries import previews
from clickloom.queries.clicks import HOLDOUT_SQL
from tests import brute_force, samples
from tests.sql_check import run_sql

MIN_AUC = 0.75


def validate_and_compute_holdout_auc(scores_pdf, data_dir, score_col="score"):
    """Assert that the scores cover exactly the holdout rows, lie in (0, 1) and reach MIN_AUC; return the AUC."""
    holdout_pdf = run_sql(
        f"{HOLDOUT_SQL} WHERE split_name = 'valid'", data_dir
    ).to_pandas()
    assert sorted(zip(scores_pdf.row_id, scores_pdf.is_attributed)) == sorted(
        zip(holdout_pdf.row_id, holdout_pdf.is_attributed)
    )
    assert scores_pdf[score_col].between(0, 1, inclusive="neither").all()
    auc = brute_force.auc(
        scores_pdf[score_col].tolist(), scores_pdf.is_attributed.tolist()
    )
    assert auc >= MIN_AUC
    return auc


def test_early_stopping_reports_auc_consistent_with_scores(spark, learnable_dir):
    scores_pdf = previews.fit_early_stopping(spark, learnable_dir).toPandas()
    assert scores_pdf.valid_auc[0] == pytest.approx(
        validate_and_compute_holdout_auc(scores_pdf, learnable_dir), abs=1e-9
    )
    assert scores_pdf.rounds_run[0] == min(
        scores_pdf.best_round[0] + 50, scores_pdf.round_limit[0]
    )


def test_daily_backtest_does_not_leak_labels_or_future_data(spark, tmp_path):
    def run_backtest(name, rows):
        samples.write_tables(spark, tmp_path / name, {"train_clicks": rows})
        return (
            previews.daily_backtest(spark, str(tmp_path / name))
            .toPandas()
            .set_index("row_id")
        )

    rows = [
        row
        for row in samples.clicks(6000, seed=1)
        if row["click_time"].date() >= samples.START.date()
    ]
    second_day = date(2024, 3, 31)
    scores_pdf = run_backtest("all", rows).sort_index()
    assert list(scores_pdf.index) == sorted(
        row["row_id"] for row in rows if row["click_time"].date() >= second_day
    )
    for day, day_pdf in scores_pdf.groupby("click_date"):
        assert set(day_pdf.train_rows) == {
            sum(row["click_time"].date() < day for row in rows)
        }
        assert day_pdf.day_auc.iloc[0] == pytest.approx(
            brute_force.auc(list(day_pdf.score), list(day_pdf.is_attributed))
        )
        assert day_pdf.day_auc.iloc[0] >= MIN_AUC

    rows_to_date = [row for row in rows if row["click_time"].date() <= second_day]
    masked_rows = [
        row | {"is_attributed": 0} if row["click_time"].date() == second_day else row
        for row in rows_to_date
    ]
    masked_pdf = run_backtest("blind", masked_rows).sort_index()
    columns = ["ip_app_count", "ip_os_device_nextClick", "score"]
    assert (
        masked_pdf[columns].equals(
            scores_pdf[scores_pdf.click_date == second_day][columns]
        )
        and masked_pdf.day_auc.isna().all()
    )
    assert run_backtest("none", []).empty


def test_both_baselines_are_evaluated_on_holdout(spark, learnable_dir):
    scores_pdf = previews.baseline_holdout_scores(spark, learnable_dir).toPandas()
    assert set(scores_pdf.model_name) == {"categorical", "numeric"}
    for _, model_pdf in scores_pdf.groupby("model_name"):
        assert model_pdf.valid_auc.iloc[0] == pytest.approx(
            validate_and_compute_holdout_auc(model_pdf, learnable_dir), abs=1e-9
        )
