import numpy as np
import pytest

from clickloom.ml import ranking
from clickloom.ml.ranking import Scores, auc_by_set
from tests import brute_force


@pytest.mark.parametrize(
    "scores_per_sort", [40, 10_000], ids=["many ranges", "one range"]
)
def test_auc_by_set_counts_ties_across_partitions_and_ranges(
    spark, monkeypatch, scores_per_sort
):
    monkeypatch.setattr(ranking, "SCORES_PER_SORT", scores_per_sort)
    rng = np.random.default_rng(1)
    batches = [
        Scores(name, label, rng.normal(label / 2, 1, size).round(1))
        for size in (0, 30, 1, 70)
        for name, label in [
            ("train", 0),
            ("train", 1),
            ("valid", 0),
            ("valid", 1),
            ("one class", 1),
        ]
    ]
    expected = {}
    for name in ("train", "valid"):
        rows = [
            (score, batch.label)
            for batch in batches
            if batch.split_name == name
            for score in batch.values
        ]
        expected[name] = brute_force.auc(*zip(*rows))
    assert auc_by_set(spark.sparkContext.parallelize(batches, 3)) == pytest.approx(
        expected, abs=1e-14
    )
