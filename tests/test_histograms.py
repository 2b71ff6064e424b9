from contextlib import closing
from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import functions as F

from clickloom import BoostedTrees, BoostingSettings, Predictors
from clickloom.ml import blocks, boosting
from clickloom.ml.block_math import xxh64
from clickloom.ml.metrics import Metric, log_loss
from clickloom.ml.weights import ClassWeights
from tests import brute_force

PREDICTORS = Predictors(["size", "kind", "noise"], categorical=["kind"])
SETTINGS = BoostingSettings(
    rounds=3,
    learning_rate=0.5,
    class_weights=ClassWeights(5.0),
    max_depth=4,
    max_leaves=9,
    min_leaf_rows=40,
    min_leaf_weight=30.0,
    l1=1.0,
    l2=2.0,
    row_share=0.8,
)


@pytest.fixture(scope="module")
def examples(spark):
    df = spark.range(0, 6000, 1, 2).selectExpr(
        "id AS row_id",
        "CASE WHEN id % 11 > 0 THEN double(pmod(hash(id), 20)) END AS size",
        "pmod(hash(id, 1), 8) AS kind",
        "double(hash(id, 2)) AS noise",
    )
    positive_pct_sql = "5 + 2 * coalesce(size, 25) + 30 * int(kind IN (1, 6))"
    return df.withColumn(
        "y", F.expr(f"int(pmod(hash(row_id, 3), 100) < {positive_pct_sql})")
    )


def fit_with_histograms(df, settings=SETTINGS, **options):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(boosting, "MOST_ROWS_FOR_MLLIB", 0)
        patch.setattr(RandomForestRegressor, "fit", None)
        return BoostedTrees(
            PREDICTORS, settings, "y", is_valid=F.col("row_id") >= 5000, **options
        ).fit(df)


@pytest.fixture(scope="module")
def model(examples):
    return fit_with_histograms(examples, measure_training=True)


def trees(model):
    return [boosting_round.tree for boosting_round in model.rounds]


def test_histogram_trees_match_mllib(model, examples):
    expected = BoostedTrees(PREDICTORS, SETTINGS, "y").fit(
        examples.filter("row_id < 5000")
    )
    for tree, expected_tree in zip(trees(model), trees(expected), strict=True):
        assert len(tree.splits()) == 8
        for node, expected_node in zip(
            tree.nodes(), expected_tree.nodes(), strict=True
        ):
            assert (node.predictor, node.left_codes) == (
                expected_node.predictor,
                expected_node.left_codes,
            )
            assert (node.value, node.gain) == pytest.approx(
                (expected_node.value, expected_node.gain), abs=1e-5
            )


@pytest.mark.parametrize("categorical", [[], ["kind"]], ids=["numbers", "categories"])
def test_supports_all_numeric_or_all_categorical_predictors(
    examples, monkeypatch, categorical
):
    estimator = BoostedTrees(
        Predictors(["kind"], categorical), replace(SETTINGS, rounds=1, bins=256), "y"
    )
    expected = estimator.fit(examples)
    monkeypatch.setattr(boosting, "MOST_ROWS_FOR_MLLIB", 0)
    difference = F.abs(estimator.fit(examples).score() - expected.score())
    assert max(row[0] for row in examples.select(difference).collect()) < 1e-8


def test_history_reports_train_and_validation_auc_per_round(model, examples):
    scores = [model.first(num_trees).score() for num_trees in (1, 2, 3)]
    rows = examples.select("row_id", *scores, "y").collect()
    assert len(model.history()) == 6
    for entry in model.history():
        split_rows = [
            row for row in rows if (row.row_id >= 5000) == (entry.split_name == "valid")
        ]
        expected = brute_force.auc(
            [row[entry.round_no] for row in split_rows], [row.y for row in split_rows]
        )
        assert entry.value == pytest.approx(expected)


@pytest.mark.usefixtures("leaves_no_scratch")
def test_trees_are_independent_of_partitioning_batching_and_checkpointing(
    model, examples, configure, monkeypatch
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 150})
    monkeypatch.setattr(blocks, "TREES_PER_CHECKPOINT", 2)
    assert trees(fit_with_histograms(examples.repartition(3))) == trees(model)


def test_resumed_fit_matches_uninterrupted_fit(model, examples, tmp_path):
    assert (
        len(
            fit_with_histograms(
                examples, progress_dir=str(tmp_path), pause_after=2
            ).rounds
        )
        == 2
    )
    resumed = fit_with_histograms(examples, progress_dir=str(tmp_path))
    assert (resumed.restored_rounds, trees(resumed)) == (2, trees(model))


def test_predictors_are_subsampled_per_node(model, examples):
    (tree,) = trees(
        fit_with_histograms(
            examples, replace(SETTINGS, rounds=1, node_column_share=0.3)
        )
    )
    assert len({node.predictor for node in tree.splits()}) > 1
    assert sum(node.gain for node in tree.splits()) < sum(
        node.gain for node in trees(model)[0].splits()
    )


@pytest.mark.parametrize("salt", ["0/1", "0/4999", "-1234567890123/4999"])
def test_block_sampling_hash_matches_spark_xxhash64(spark, salt):
    hashes = (
        spark.range(50)
        .select(F.xxhash64("id"), F.xxhash64("id", F.lit(salt)))
        .collect()
    )
    seeds, expected = np.array(hashes).astype(np.uint64).T
    assert xxh64(salt.encode(), seeds).tolist() == expected.tolist()


def test_auc_is_computed_without_unpacking_blocks(model, examples, monkeypatch):
    monkeypatch.setattr(blocks.BlockTable, "margins", None)
    fitted = fit_with_histograms(
        examples, replace(SETTINGS, rounds=1), measure_training=True
    )
    assert fitted.rounds == model.rounds[:1]


def test_each_stored_row_is_decoded_once_per_fit(model, examples, spark, monkeypatch):
    decoded_count = spark.sparkContext.accumulator(0)
    from_bytes = blocks.from_bytes

    def decode_and_count(payload):
        block = from_bytes(payload)
        decoded_count.add(len(block.label))
        return block

    monkeypatch.setattr(blocks, "from_bytes", decode_and_count)
    cached_rdd_ids = set(spark.sparkContext._jsc.getPersistentRDDs())
    assert fit_with_histograms(examples, measure_training=True).rounds == model.rounds
    assert decoded_count.value == 6000
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= cached_rdd_ids


def test_custom_metric_receives_all_rows_without_rescanning_table(examples):
    def compute_total_loss(scored_df):
        assert not scored_df.inputFiles()
        return scored_df.agg(log_loss() * F.count("*")).first()[0]

    custom_metrics = [Metric("loss", compute_total_loss, higher_is_better=False)]
    settings = replace(SETTINGS, rounds=1)
    fitted = fit_with_histograms(
        examples, settings, further_metrics=custom_metrics, measure_training=True
    )
    grouped_by_split = fitted.transform(examples).groupBy(
        F.expr("if(row_id < 5000, 'train', 'valid')")
    )
    expected = dict(grouped_by_split.agg(log_loss(label="y") * F.count("*")).collect())
    assert fitted.rounds[0].further["loss"] == pytest.approx(expected, rel=1e-12)


@pytest.fixture(scope="module")
def stored(model, examples):
    df = examples.selectExpr(
        *PREDICTORS.names, "y AS label", "row_id AS draw", "false AS is_valid"
    )
    with closing(blocks.BlockTable(df, model)) as block_table:
        yield block_table


def bytes_per_row(batches):
    return sum(array.nbytes for batch in batches.collect() for array in batch) // 6000


def test_sampled_row_stores_only_codes_label_and_score(stored):
    assert (
        bytes_per_row(
            stored.examples(["size", "kind"], ClassWeights(), 1e-6, 1.0, "0/0")
        )
        == 2 + 1 + 8
    )


def test_constant_margin_is_not_cached_per_row(stored):
    assert bytes_per_row(stored._batches.train) == 3 + 1 + 8
