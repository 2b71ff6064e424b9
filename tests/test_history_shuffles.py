import pytest

from clickloom.runtime.scratch import ScratchFolder
from clickloom.streaming.scoring import HistoryScorer
from tests.plans import get_physical_plan


class PlanCaptured(Exception):
    """Raised to abort a build and capture its training DataFrame before it is materialized."""


def test_both_ip_history_joins_share_one_shuffle_of_clicks(
    spark, configure, monkeypatch, tmp_path
):
    def capture_plan(scratch, df):
        raise PlanCaptured(df)

    configure({"spark.sql.autoBroadcastJoinThreshold": 1000})
    monkeypatch.setattr(ScratchFolder, "keep", capture_plan)
    id_exprs = [
        "id AS row_id",
        "id % 100 AS ip",
        "id % 3 AS app",
        "1 AS device",
        "1 AS os",
        "id % 3 AS channel",
    ]
    other_exprs = ["timestamp_ntz '2024-01-01' AS click_time", "0 AS is_attributed"]
    with pytest.raises(PlanCaptured) as exc_info:
        HistoryScorer.build(
            spark.range(600).selectExpr(*id_exprs, *other_exprs), str(tmp_path)
        )
    (examples_df,) = exc_info.value.args
    assert get_physical_plan(examples_df).count(" Exchange ") == 3
    assert [tuple(row[-3:]) for row in examples_df.collect()] == [(2, 200, 3)] * 600
