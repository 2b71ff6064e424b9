import math
from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml import Pipeline
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import functions as F

from clickloom import BoostedModel, BoostedTrees, BoostingSettings, Predictors
from clickloom.ml import boosting, margins
from clickloom.ml.binning import Binning, Vocabularies
from clickloom.ml.metrics import AUC, Metric
from clickloom.ml.progress import CheckpointMismatchError
from clickloom.ml.settings import DecayingRate
from clickloom.ml.trees import add_tree, sum_of_trees
from clickloom.ml.weights import ClassWeights
from clickloom.runtime.scratch import materialize
from tests import brute_force
from tests.plans import get_physical_plan
from tests.samples import create_dataframe

SCHEMA = "row_id bigint, size double, kind int, noise double, constant int, y int"
PREDICTORS = Predictors(["size", "kind", "noise", "constant"], categorical=[1])
SETTINGS = BoostingSettings(
    rounds=4,
    learning_rate=DecayingRate(0.5, 0.9),
    max_depth=3,
    min_leaf_rows=5,
    row_share=0.8,
)


@pytest.fixture(scope="module")
def examples(spark):
    """Generate rows where a large or null `size` and two non-adjacent `kind` values predict positives."""
    rng = np.random.default_rng(1)
    rows = []
    for row_id in range(1500):
        size = None if rng.random() < 0.1 else float(rng.integers(20))
        kind = int(rng.integers(8))
        margin = -3 + 3 * (size is None or size > 14) + 3 * (kind in (1, 6))
        label = int(rng.random() < 1 / (1 + math.exp(-margin)))
        predictors = {"size": size, "kind": kind, "noise": rng.random(), "constant": 1}
        rows.append({"row_id": row_id, **predictors, "y": label})
    return create_dataframe(spark, rows, SCHEMA)


def fit(df, settings=SETTINGS, **options):
    return BoostedTrees(PREDICTORS, settings, "y", **options).fit(df)


def holdout():
    return F.col("row_id") >= 1100


@pytest.fixture(scope="module")
def model(examples):
    return fit(examples, is_valid=holdout(), measure_training=True)


def scores(model, df):
    return [row.score for row in model.transform(df).orderBy("row_id").collect()]


def test_model_learns_and_history_matches_staged_predictions(model, examples):
    assert model.best_metric() > 0.85
    for entry in model.history():
        split_df = examples.filter(holdout() == (entry.split_name == "valid"))
        pairs = (
            model.first(entry.round_no)
            .transform(split_df)
            .select("score", "y")
            .collect()
        )
        assert entry.value == pytest.approx(brute_force.auc(*zip(*pairs)))
        assert entry.learning_rate == pytest.approx(0.5 * 0.9 ** (entry.round_no - 1))


def test_tree_uses_max_gain_split_and_regularised_newton_step(examples):
    settings = BoostingSettings(
        rounds=1, max_depth=1, class_weights=ClassWeights(4.0), l1=2.0, l2=3.0
    )
    model = BoostedTrees(Predictors(["size"]), settings, "y").fit(examples)

    size, label = np.array(examples.fillna(-1).select("size", "y").collect()).T
    weight = 1 + 3 * label
    p = np.average(label, weights=weight)
    gradient = weight * (label - p)
    hessian = weight * p * (1 - p)
    splits = [(size <= threshold, size > threshold) for threshold in range(-1, 19)]
    gains = [
        sum(gradient[mask].sum() ** 2 / hessian[mask].sum() for mask in split)
        for split in splits
    ]
    leaf_values = [
        0.1
        * (gradient[mask].sum() - 2 * np.sign(gradient[mask].sum()))
        / (hessian[mask].sum() + 3)
        for mask in splits[np.argmax(gains)]
    ]
    tree = model.rounds[0].tree
    assert model.base_margin == pytest.approx(math.log(p / (1 - p)))
    assert tree.gain == pytest.approx(max(gains))
    assert [child.value for child in tree.children] == pytest.approx(leaf_values)


def test_importances_count_all_splits_and_rank_informative_features_first(model):
    importances = {importance.feature: importance for importance in model.importances()}
    assert {importances["size"].gain_rank, importances["kind"].gain_rank} == {1, 2}
    assert (
        importances["constant"].splits,
        importances["constant"].gain,
        importances["constant"].split_rank,
    ) == (0, 0, 4)
    total_splits = sum(
        len(boosting_round.tree.splits()) for boosting_round in model.rounds
    )
    assert sum(importance.splits for importance in importances.values()) == total_splits


def test_tree_size_limits_are_enforced(examples):
    base_settings = replace(SETTINGS, rounds=1, max_depth=6, row_share=1.0)
    assert (
        len(fit(examples, replace(base_settings, max_leaves=5)).rounds[0].tree.splits())
        == 4
    )
    assert (
        not fit(examples, replace(base_settings, min_gain=1e9)).rounds[0].tree.splits()
    )
    for settings in (
        replace(base_settings, min_leaf_rows=200),
        replace(base_settings, min_leaf_weight=50.0),
    ):
        leaf_sizes = np.unique(
            scores(fit(examples, settings), examples), return_counts=True
        )[1]
        assert len(leaf_sizes) > 1 and leaf_sizes.min() >= 200


def test_early_stopping_selects_earliest_best_round(examples):
    losses = iter([5.0, 3.0, 4.0, 3.0, 1.0])
    stub_metric = Metric("scripted", lambda df: next(losses), higher_is_better=False)
    model = fit(
        examples,
        replace(SETTINGS, rounds=50, patience=2),
        is_valid=holdout(),
        metric=stub_metric,
    )
    assert (len(model.rounds), model.best_round(), len(model.best().rounds)) == (
        4,
        2,
        2,
    )


@pytest.mark.parametrize(
    ("gains", "best_round"), [([1, 2, 3, 4], 2), ([1, 2, 2, 2], 2), ([2, 1, 1], 1)]
)
def test_early_stopping_triggers_when_any_metric_plateaus(
    spark, examples, tmp_path, gains, best_round
):
    gain_values = iter(gains)
    loss_values = iter([5.0, 3.0, 4.0, 3.0])
    model = fit(
        examples,
        replace(SETTINGS, rounds=50, patience=2, max_depth=1),
        is_valid=holdout(),
        metric=Metric("gain", lambda df: next(gain_values), higher_is_better=True),
        further_metrics=[
            Metric("loss", lambda df: next(loss_values), higher_is_better=False)
        ],
    )
    model.save(spark, str(tmp_path / "model"))
    loaded = BoostedModel.load(spark, str(tmp_path / "model"))
    assert (len(loaded.rounds), loaded.best_round()) == (len(gains), best_round)
    assert [entry.value for entry in loaded.history("loss")] == [5.0, 3.0, 4.0, 3.0][
        : len(gains)
    ]


def test_model_is_independent_of_partitioning_and_parallelism(spark, configure):
    """Use more rows than MLlib samples to find splits, with rare bins that a sample can miss."""
    df = spark.range(0, 40_000, 1, 3).selectExpr(
        "id AS row_id",
        "CASE WHEN id % 9000 > 0 THEN pow(abs(hash(id)) / 2e9, 9) END AS size",
        "int(id % 8) AS kind",
        "double(hash(id, 1)) AS noise",
        "1 AS constant",
        "int(id % 9000 = 0 OR pmod(hash(id, 2), 100) < id % 8) AS y",
    )
    settings = replace(SETTINGS, rounds=2, max_depth=5, min_leaf_rows=1)
    baseline = fit(df, settings)
    configure(
        {
            "spark.sql.files.minPartitionNum": 1,
            "spark.sql.leafNodeDefaultParallelism": 1,
        }
    )
    assert fit(df.repartition(11), settings).rounds == baseline.rounds


def test_small_dataset_keeps_all_bins_or_raises(examples):
    small_df = examples.filter("row_id < 120")
    assert (
        len(fit(small_df, SETTINGS.with_rounds(1)).binning.edges["noise"])
        == SETTINGS.bins - 2
    )
    with pytest.raises(ValueError, match="too few rows"):
        fit(
            small_df.filter("row_id < 40").withColumn("kind", F.col("row_id")),
            SETTINGS.with_rounds(1),
        )


def test_add_tree_updates_margins_without_python_udf(model, examples):
    binned_df = materialize(
        examples.select(
            "row_id", model.binning.codes().alias("codes"), F.lit(1.0).alias("margin")
        )
    )
    for tree in (
        model.rounds[-1].tree,
        next(node for node in model.rounds[0].tree.nodes() if not node.children),
    ):
        updated_df = add_tree(binned_df, tree, model.binning)
        assert "Python" not in get_physical_plan(updated_df)
        assert updated_df.filter(
            F.col("margin") != 1 + sum_of_trees([tree], model.binning, F.col("codes"))
        ).isEmpty()


def test_training_data_is_cached_only_during_tree_fit(examples, monkeypatch):
    calls = []
    original_fit = RandomForestRegressor.fit

    def spy_fit(estimator, df):
        calls.append((df, df.storageLevel.useMemory))
        return original_fit(estimator, df)

    monkeypatch.setattr(RandomForestRegressor, "fit", spy_fit)
    fit(examples, replace(SETTINGS, rounds=2))
    assert [(was_cached, df.storageLevel.useMemory) for df, was_cached in calls] == [
        (True, False)
    ] * 2


def test_validation_rows_do_not_leak_into_training(model, examples):
    assert scores(fit(examples.filter(~holdout())), examples) == pytest.approx(
        scores(model, examples)
    )


def test_resumed_fit_matches_uninterrupted_fit(model, examples, tmp_path, monkeypatch):
    options = {"is_valid": holdout(), "progress_dir": str(tmp_path)}
    assert len(fit(examples, pause_after=2, **options).rounds) == 2
    trained_rounds = []
    original_grow_tree = boosting.grow_tree
    monkeypatch.setattr(
        boosting,
        "grow_tree",
        lambda *args: trained_rounds.append(args[-1]) or original_grow_tree(*args),
    )
    resumed = fit(examples, **options)
    assert (
        resumed.restored_rounds,
        fit(examples, **options).restored_rounds,
        trained_rounds,
    ) == (2, 4, [2, 3])
    assert scores(resumed, examples) == pytest.approx(scores(model, examples))

    with pytest.raises(CheckpointMismatchError, match="settings"):
        fit(examples, replace(SETTINGS, learning_rate=lambda index: 0.5), **options)
    with pytest.raises(CheckpointMismatchError, match="input"):
        fit(examples.filter("row_id <> 7"), **options)


@pytest.mark.usefixtures("leaves_no_scratch")
def test_cache_eviction_does_not_change_scores(spark, model, examples, monkeypatch):
    def clear_cache_and_evaluate(df):
        spark.catalog.clearCache()
        return AUC.measure(df)

    monkeypatch.setattr(margins, "TREES_PER_CHECKPOINT", 3)
    retrained = fit(
        examples,
        is_valid=holdout(),
        metric=Metric("auc", clear_cache_and_evaluate, True),
    )
    assert scores(retrained, examples) == pytest.approx(scores(model, examples))


def test_loaded_model_matches_original_including_null_and_unseen_values(
    spark, model, examples, tmp_path
):
    model.save(spark, str(tmp_path / "model"))
    loaded = BoostedModel.load(spark, str(tmp_path / "model"))
    edge_case_rows = [
        {"row_id": -1},
        {"row_id": -2, "size": math.inf, "kind": 99, "noise": math.nan},
    ]
    df = examples.union(create_dataframe(spark, edge_case_rows, SCHEMA))
    assert scores(loaded, df) == scores(model, df)
    assert all(0 < score < 1 for score in scores(loaded, df))
    assert loaded.history() == model.history()


def test_fits_tiny_dataset_as_mllib_pipeline_stage(examples):
    small_df = examples.filter("row_id < 12")
    pipeline = Pipeline(stages=[BoostedTrees(PREDICTORS, SETTINGS.with_rounds(1), "y")])
    assert pipeline.fit(small_df).transform(small_df).columns == [
        *small_df.columns,
        "score",
    ]


@pytest.mark.parametrize(
    ("label", "message"),
    [
        (
            "CASE WHEN row_id < 1100 THEN 0 ELSE y END",
            "training set has no row with y = 1",
        ),
        (
            "CASE WHEN row_id < 1100 THEN y ELSE 1 END",
            "validation set has no row with y = 0",
        ),
        ("y * 2", "must be 0 or 1"),
    ],
)
def test_invalid_labels_raise_descriptive_error(examples, label, message):
    with pytest.raises(ValueError, match=message):
        fit(examples.withColumn("y", F.expr(label)), is_valid=holdout())


def test_vocabularies_rank_by_frequency_then_value_after_reload(spark, tmp_path):
    df = create_dataframe(
        spark,
        [{"k": k} for k in (9, 9, 9, 5, 5, 7, 7, 1, None, None, None, None)],
        "k int",
    )
    Vocabularies.fit(df, ["k"], size=3).save(spark, str(tmp_path / "v.json"))
    loaded = Vocabularies.load(spark, str(tmp_path / "v.json"))
    assert dict(df.select("k", loaded.code("k", other=99)).collect()) == {
        9: 0,
        5: 1,
        7: 2,
        1: 99,
        None: 99,
    }


def test_bin_codes_are_monotonic_and_in_range(examples):
    binning = Binning.fit(
        examples, examples, Predictors(["size", "kind"], ["kind"]), bins=5
    )
    code_cols = [binning.code_of(name, binning.codes()) for name in ("size", "kind")]
    rows = examples.select("size", *code_cols).orderBy("size").collect()
    _, size_codes, kind_codes = zip(*rows)
    assert list(size_codes) == sorted(size_codes)
    assert set(size_codes) == set(kind_codes) == set(range(5))
    assert [code == 0 for code in size_codes] == [row.size is None for row in rows]


def test_vector_metadata_names_features_and_marks_categoricals(spark):
    df = create_dataframe(
        spark, [{"kind": 3, "noise": math.nan, "constant": 1}], SCHEMA
    )
    assembled_df = PREDICTORS.assemble(df)
    attrs = assembled_df.schema["features"].metadata["ml_attr"]["attrs"]
    assert attrs["nominal"] == [{"idx": 1, "name": "kind"}]
    assert [attr["name"] for attr in attrs["numeric"]] == ["size", "noise", "constant"]
    assert list(assembled_df.first().features) == [-1, 3, -1, 1]
