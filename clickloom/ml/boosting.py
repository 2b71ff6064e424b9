"""Gradient boosting with logistic loss, training one distributed tree per round.

MLlib's boosted classifier has a constant learning rate, stops early only on a loss tolerance, and cannot
resume. This estimator adds a learning rate schedule, early stopping on any metric, and resumable training.
"""

from __future__ import annotations

import hashlib
import logging
import math
import random
from collections.abc import Callable, Sequence
from contextlib import closing
from dataclasses import replace
from functools import partial

from pyspark.ml import Estimator
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickloom.functions.fingerprints import fingerprint, row_hash
from clickloom.ml.binning import Binning
from clickloom.ml.block_math import MIN_HESSIAN
from clickloom.ml.blocks import DRAW_STEPS, BlockTable
from clickloom.ml.histograms import grow_from_histograms
from clickloom.ml.margins import MarginTracker
from clickloom.ml.metrics import AUC, Metric
from clickloom.ml.model import BoostedModel, BoostingRound, probability
from clickloom.ml.predictors import Predictors
from clickloom.ml.progress import TrainingCheckpoint
from clickloom.ml.settings import BoostingSettings
from clickloom.ml.trees import Node, grow_tree
from clickloom.ml.weights import ClassCounts, ClassWeights
from clickloom.runtime.parallel import run_concurrently

logger = logging.getLogger(__name__)

# MLlib creates and caches several objects per row for every tree. Above this many training rows,
# trees are grown from histograms of the packed bin codes instead, using the same split rules.
MOST_ROWS_FOR_MLLIB = 1_000_000

WORKING_COLUMNS = ("label", "draw", "is_valid", "codes", "margin")

# Evaluates metrics on the current margins, returning one {split name: value} dict per metric.
MetricEvaluator = Callable[[Sequence[Metric]], list[dict[str, float]]]


class BoostedTrees(Estimator):
    """Gradient-boosted tree estimator. `fit(df)` returns a `BoostedModel` with all completed rounds.

    The input is scanned several times before the first tree, so it should be a materialized table.

    Args:
        predictors: The feature columns.
        settings: Hyperparameters for the number and shape of the trees.
        label: The binary (0/1) label column.
        row_key: A unique key column. Sampling uses its hash, so a retried task selects the same rows.
        is_valid: True for validation rows, which are used only for early stopping. If omitted, all rounds run.
        metric: The metric evaluated after each round and used for early stopping.
        further_metrics: Additional metrics to evaluate. Training stops when any metric stops improving.
            `metric` selects the best round, unless only an additional metric stopped improving.
        measure_training: Whether to also evaluate metrics on the training set.
        progress_dir: A checkpoint directory where each completed round is saved. A later fit resumes
            from it, provided that the input and settings are the same.
        pause_after: Return once the model has this many rounds, so training can be resumed later.
    """

    def __init__(
        self,
        predictors: Predictors,
        settings: BoostingSettings,
        label: str,
        *,
        row_key: str = "row_id",
        is_valid: Column | None = None,
        metric: Metric = AUC,
        further_metrics: Sequence[Metric] = (),
        measure_training: bool = False,
        progress_dir: str | None = None,
        pause_after: int | None = None,
    ):
        super().__init__()
        if conflicts := set(predictors.names) & {label, *WORKING_COLUMNS}:
            raise ValueError(f"these columns cannot be predictors: {sorted(conflicts)}")
        if len({m.name for m in (metric, *further_metrics)}) <= len(further_metrics):
            raise ValueError("the metrics must have different names")
        self.predictors = predictors
        self.settings = settings
        self.label = label
        self.row_key = row_key
        self.is_valid = is_valid
        self.metric = metric
        self.further_metrics = tuple(further_metrics)
        self.measure_training = measure_training
        self.progress_dir = progress_dir
        self.pause_after = pause_after

    def _fit(self, dataset: DataFrame) -> BoostedModel:
        df = dataset.select(
            *self.predictors.names,
            F.col(self.label).alias("label"),
            F.xxhash64(self.row_key).alias("draw"),
            F.lit(False if self.is_valid is None else self.is_valid).alias("is_valid"),
        )
        counts = self._training_counts(df)
        weights = self.settings.weights(counts)
        progress = model = None
        if self.progress_dir:
            progress = TrainingCheckpoint(
                df.sparkSession, self.progress_dir, self._origin(df)
            )
            model = progress.saved_model()
        model = model or self._model_without_trees(df, counts, weights)
        if not self._is_finished(model) and sum(counts) > MOST_ROWS_FOR_MLLIB:
            with closing(BlockTable(df, model)) as blocks:
                self._add_rounds_on_blocks(model, blocks, counts, progress)
        elif not self._is_finished(model):
            binned_df = df.withColumns(
                {"codes": model.binning.codes(), "margin": model.margin()}
            )
            with closing(
                MarginTracker(binned_df.drop(*self.predictors.names), sum(counts))
            ) as margins:
                self._add_rounds(model, margins, weights, progress)
        model.decided_by = next(
            iter(model.stalled_metrics(self.settings.patience)), None
        )
        return model

    def _add_rounds_on_blocks(
        self,
        model: BoostedModel,
        blocks: BlockTable,
        counts: ClassCounts,
        progress: TrainingCheckpoint | None,
    ) -> None:
        while not self._is_finished(model):
            round_index = len(model.rounds)
            tree = grow_from_histograms(
                blocks,
                counts,
                self._predictors_of(round_index),
                self.settings,
                round_index,
            )
            blocks.add(tree)
            self._complete(model, tree, partial(self._on_blocks, blocks), progress)

    def _add_rounds(
        self,
        model: BoostedModel,
        margins: MarginTracker,
        weights: ClassWeights,
        progress: TrainingCheckpoint | None,
    ) -> None:
        def grow(round_index: int, total_hessian: float | None) -> Node | None:
            if round_index == self._last_round():
                return None
            return self._grow(
                margins.rows, total_hessian, model.binning, weights, round_index
            )

        tree = grow(
            len(model.rounds),
            margins.compute(self._total_curvature(weights, len(model.rounds))),
        )
        while not self._is_finished(model):
            round_index = len(model.rounds)
            total_hessian = margins.add(
                tree, model.binning, self._total_curvature(weights, round_index + 1)
            )
            # Grow the next tree while evaluating this one. The work is wasted only on early stopping.
            complete_round = partial(
                self._complete,
                model,
                tree,
                partial(self._on_rows, margins.rows),
                progress,
            )
            steps = [complete_round, partial(grow, round_index + 1, total_hessian)]
            _, tree = run_concurrently(margins.rows.sparkSession, steps)

    def _complete(
        self,
        model: BoostedModel,
        tree: Node,
        evaluate: MetricEvaluator,
        progress: TrainingCheckpoint | None,
    ) -> None:
        """Evaluate metrics and append the tree as the next round. The margins must already include the tree."""
        model.rounds.append(
            BoostingRound(
                tree, self.settings.rate(len(model.rounds)), *self._measure(evaluate)
            )
        )
        logger.info(
            "completed round %d %s", len(model.rounds), model.rounds[-1].metrics or ""
        )
        if progress:
            progress.save_last_round(model)

    def _training_counts(self, df: DataFrame) -> ClassCounts:
        """Return the training class counts, after validating that every split in use has both classes."""
        binary_label = F.when(F.col("label") == 0, 0).when(F.col("label") == 1, 1)
        count_rows = df.groupBy("is_valid", binary_label).count().collect()
        counts = {(is_valid, label): count for is_valid, label, count in count_rows}
        if any(is_valid is None or label is None for is_valid, label in counts):
            raise ValueError(f"every row needs a set, and {self.label} must be 0 or 1")
        for name in (
            ["training"] if self.is_valid is None else ["training", "validation"]
        ):
            for label in (0, 1):
                if (name == "validation", label) not in counts:
                    raise ValueError(
                        f"the {name} set has no row with {self.label} = {label}"
                    )
        return ClassCounts(counts[False, 1], counts[False, 0])

    def _origin(self, df: DataFrame) -> dict[str, str]:
        """Return the settings and input fingerprints that a checkpoint must match to be resumed."""
        rates = tuple(map(self.settings.rate, range(self.settings.rounds)))
        metrics = [
            (m.name, m.higher_is_better) for m in (self.metric, *self.further_metrics)
        ]
        eval_config = (metrics, self.measure_training)
        config = (
            self.predictors,
            replace(self.settings, learning_rate=0.0),
            rates,
            eval_config,
        )
        # Cast doubles to float to drop the low-order bits, which vary with summation order.
        columns = [
            F.col(name).cast("float") if dtype == "double" else name
            for name, dtype in df.dtypes
        ]
        hashes_df = df.select(row_hash(columns).alias("hash"))
        return {
            "settings": hashlib.sha256(repr(config).encode()).hexdigest(),
            "input": hashes_df.agg(fingerprint(F.col("hash"))).first()[0],
        }

    def _model_without_trees(
        self, df: DataFrame, counts: ClassCounts, weights: ClassWeights
    ) -> BoostedModel:
        """Initialize a model with bins and a loss-minimizing base margin fitted on the training set."""
        settings, num_rows = self.settings, sum(counts)
        train_df = df.filter(~F.col("is_valid"))
        sample_df = train_df.filter(
            _is_sampled(settings.bin_sample_rows / num_rows, settings.seed, -1)
        )
        binning = Binning.fit(train_df, sample_df, self.predictors, settings.bins)
        odds = (
            counts.positives * weights.positive / (counts.negatives * weights.negative)
        )
        extra_metrics = {m.name: m.higher_is_better for m in self.further_metrics}
        return BoostedModel(
            self.predictors,
            binning,
            math.log(odds),
            self.metric.higher_is_better,
            further_metrics=extra_metrics,
        )

    def _last_round(self) -> int:
        return min(self.settings.rounds, self.pause_after or self.settings.rounds)

    def _is_finished(self, model: BoostedModel) -> bool:
        return len(model.rounds) >= self._last_round() or bool(
            model.stalled_metrics(self.settings.patience)
        )

    def _is_example(self, round_index: int) -> Column:
        return ~F.col("is_valid") & _is_sampled(
            self.settings.row_share, self.settings.seed, round_index
        )

    def _total_curvature(
        self, weights: ClassWeights, round_index: int
    ) -> Column | None:
        """Build the Hessian sum over a round's sampled rows, or return None if `min_leaf_weight` is zero."""
        total = F.sum(
            F.when(
                self._is_example(round_index),
                _curvature(weights, probability(F.col("margin"))),
            )
        )
        return total if self.settings.min_leaf_weight else None

    def _grow(
        self,
        df: DataFrame,
        total_hessian: float | None,
        binning: Binning,
        weights: ClassWeights,
        round_index: int,
    ) -> Node:
        weight = weights.of(F.col("label"))
        label = F.col("label")
        score = F.col("score")
        examples_df = (
            df.filter(self._is_example(round_index))
            .withColumn("score", probability(F.col("margin")))
            .select(
                "codes",
                (weight * (label - score)).alias("gradient"),
                _curvature(weights, score).alias("curvature"),
            )
        )
        return grow_tree(
            examples_df,
            total_hessian,
            self._predictors_of(round_index),
            binning,
            self.settings,
            round_index,
        )

    def _predictors_of(self, round_index: int) -> Predictors:
        """Sample the features for a round's tree."""
        settings = self.settings
        names = self.predictors.names
        sampled_features = random.Random(f"{settings.seed}/{round_index}").sample(
            names, max(1, round(settings.column_share * len(names)))
        )
        return self.predictors.only(sorted(sampled_features, key=names.index))

    def _measured_sets(self) -> list[str]:
        return ["train"] * self.measure_training + ["valid"] * (
            self.is_valid is not None
        )

    def _measure(
        self, evaluate: MetricEvaluator
    ) -> tuple[dict[str, float], dict[str, dict[str, float]]]:
        """Return the primary metric by split, and the additional metrics by name and split."""
        if not self._measured_sets():
            return {}, {}
        primary, *extra = evaluate((self.metric, *self.further_metrics))
        return primary, {
            m.name: values for m, values in zip(self.further_metrics, extra)
        }

    def _on_rows(
        self, df: DataFrame, metrics: Sequence[Metric]
    ) -> list[dict[str, float]]:
        scored_df = df.filter(F.col("is_valid") | self.measure_training).select(
            F.when(F.col("is_valid"), "valid").otherwise("train").alias("split_name"),
            "label",
            probability(F.col("margin")).alias("score"),
        )
        split_names = self._measured_sets()
        return run_concurrently(
            df.sparkSession,
            [partial(m.on_sets, scored_df, split_names) for m in metrics],
        )

    def _on_blocks(
        self, blocks: BlockTable, metrics: Sequence[Metric]
    ) -> list[dict[str, float]]:
        """Evaluate AUC directly on the blocks, unpacking them into rows only for other metrics."""
        row_metrics = [m for m in metrics if m is not AUC]
        values = iter(
            self._on_rows(blocks.margins(self.measure_training), row_metrics)
            if row_metrics
            else []
        )
        return [
            blocks.auc(self.measure_training) if m is AUC else next(values)
            for m in metrics
        ]


def _curvature(weights: ClassWeights, score: Column) -> Column:
    return weights.of(F.col("label")) * F.greatest(
        score * (1 - score), F.lit(MIN_HESSIAN)
    )


def _is_sampled(share: float, seed: int, round_index: int) -> Column:
    """Build a filter that samples about `share` of the rows. It varies by seed and round, but not on retry."""
    bucket = F.pmod(
        F.xxhash64("draw", F.lit(f"{seed}/{round_index}")), F.lit(DRAW_STEPS)
    )
    return F.lit(True) if share >= 1 else bucket < share * DRAW_STEPS
