import math
import random

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator

from clickloom.ml.metrics import (
    AUC,
    Metric,
    approx_roc_auc,
    log_loss,
    score_metrics_by,
    roc_auc,
)
from clickloom.ml.weights import ClassCounts, ClassWeights
from tests import brute_force
from tests.plans import get_physical_plan
from tests.samples import create_dataframe


def create_scored_df(spark, scores, labels, groups=None):
    groups = groups or [0] * len(scores)
    rows = [
        {"score": score, "label": label, "g": g}
        for score, label, g in zip(scores, labels, groups)
    ]
    return create_dataframe(spark, rows, "score double, label int, g int")


@pytest.fixture
def many_ranges(configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})


@pytest.fixture(scope="module")
def noisy():
    rng = random.Random(1)
    scores = [
        rng.choice([0.25, round(rng.random(), 2), rng.random()]) for _ in range(900)
    ]
    return scores, [int(rng.random() < score) for score in scores]


def test_auc_counts_ties_as_half(spark):
    assert (
        AUC.measure(
            create_scored_df(spark, [0.1, 0.4, 0.4, 0.6, 0.8, None], [0, 0, 1, 0, 1, 1])
        )
        == 0.75
    )


def test_auc_by_group_matches_brute_force(spark, noisy, many_ranges):
    scores, labels = noisy
    groups = [i % 3 if label else i % 4 for i, label in enumerate(labels)]
    actual = {
        row.g: row
        for row in score_metrics_by(
            create_scored_df(spark, scores, labels, groups), ["g"]
        ).collect()
    }
    assert actual[3].auc is None
    for group in range(4):
        group_rows = [
            (score, label)
            for score, label, g in zip(scores, labels, groups)
            if g == group
        ]
        assert [actual[group].auc] == brute_force.approx_values(
            [brute_force.auc(*zip(*group_rows))], rel=1e-12
        )
        assert actual[group].row_count == len(group_rows)
        assert actual[group].mean_score == pytest.approx(
            sum(score for score, _ in group_rows) / len(group_rows)
        )


def test_auc_matches_mllib_evaluator(spark, noisy, many_ranges):
    mllib_auc = Metric.from_evaluator(
        "area", BinaryClassificationEvaluator(rawPredictionCol="score", numBins=0)
    )
    assert mllib_auc.higher_is_better
    assert AUC.measure(create_scored_df(spark, *noisy)) == pytest.approx(
        mllib_auc.measure(create_scored_df(spark, *noisy))
    )


def test_auc_scans_input_once_and_reshuffles_distinct_scores_once(spark, configure):
    configure({"spark.sql.adaptive.enabled": False})
    plan = get_physical_plan(
        roc_auc(spark.range(100).selectExpr("id / 100 AS score", "id % 2 AS label"))
    )
    assert (
        plan.count("Exchange shufflepartitionidpassthrough") == 1
        and "ReusedExchange" in plan
    )
    assert "rangepartitioning" not in plan and "hashpartitioning(range" not in plan


def test_auc_is_null_for_empty_input(spark):
    assert tuple(roc_auc(create_scored_df(spark, [], [])).first()) == (0, 0, None)


@pytest.mark.parametrize("spread", [1.0, 1e-9], ids=["wide", "crowded"])
def test_approx_auc_bounds_contain_exact_auc(spark, noisy, spread):
    scores = [0.0, 1.0, *(0.5 + (score - 0.5) * spread for score in noisy[0])]
    labels = [1, 0, *noisy[1]]
    actual = approx_roc_auc(create_scored_df(spark, scores, labels)).first()
    assert actual.auc_low <= brute_force.auc(scores, labels) <= actual.auc_high
    assert actual.auc_low <= actual.auc <= actual.auc_high <= actual.auc_low + 0.005
    assert actual.auc_low < actual.auc_high


def test_approx_auc_subdivides_only_dense_buckets_per_group(spark, noisy):
    scores, labels = noisy
    clustered_scores = [
        0.5 + score * (1e-4 if i % 9 == 0 else 1e-11) for i, score in enumerate(scores)
    ]
    df = create_scored_df(
        spark,
        scores + clustered_scores,
        labels * 2,
        [1] * len(scores) + [None] * len(scores),
    )
    actual = {row.g: row for row in approx_roc_auc(df, ["g"]).collect()}
    assert actual[1][1:] == approx_roc_auc(df.filter("g = 1")).first()
    assert (
        actual[None].auc_low
        <= brute_force.auc(clustered_scores, labels)
        <= actual[None].auc_high
    )
    assert 0 < actual[None].auc_high - actual[None].auc_low <= 0.005


def test_log_loss_is_weighted_mean_without_clipping(spark):
    df = create_scored_df(spark, [0.5, 0.1, None], [1, 0, 1])
    unweighted, weighted = df.agg(
        log_loss(), log_loss(weights=ClassWeights(positive=3))
    ).first()
    assert unweighted == pytest.approx(-(math.log(0.5) + math.log(0.9)) / 2)
    assert weighted == pytest.approx(-(3 * math.log(0.5) + math.log(0.9)) / 4)
    assert (
        create_scored_df(spark, [0.0, 0.5], [1, 1]).agg(log_loss()).first()[0]
        == math.inf
    )


@pytest.mark.parametrize(
    ("counts", "weights"),
    [((2, 6), (3, 1)), ((6, 2), (1, 3)), ((4, 4), (1, 1)), ((0, 4), (1, 1))],
)
def test_balancing_upweights_minority_class(counts, weights):
    assert ClassWeights.balancing(ClassCounts(*counts)) == weights
