"""A fitted gradient-boosted model with scoring, feature importances and JSON persistence."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field
from typing import NamedTuple

from pyspark.ml import Model
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.functions.numbers import sigmoid
from clickloom.ml.binning import Binning
from clickloom.ml.predictors import Predictors
from clickloom.ml.trees import Node, sum_of_trees
from clickloom.runtime import files

MODEL_FILE = "model.json"
TREES_FOLDER = "trees"

# Log-odds are clipped to this magnitude to keep every probability strictly between 0 and 1.
MARGIN_LIMIT = 30.0


@dataclass(frozen=True)
class BoostingRound:
    """One round's tree, the learning rate applied to its leaves, and the resulting metrics.

    `metrics` holds the primary metric by dataset split ('train' or 'valid'). `further` holds the same
    mapping for each additional metric, keyed by metric name.
    """

    tree: Node
    learning_rate: float
    metrics: dict[str, float]
    further: dict[str, dict[str, float]] = field(default_factory=dict)


class Measurement(NamedTuple):
    """A metric value on one dataset split after `round_no` boosting rounds."""

    split_name: str
    round_no: int
    learning_rate: float
    value: float
    is_best: bool


class FeatureImportance(NamedTuple):
    """A feature's split count and total gain, with its 1-based rank by each."""

    feature: str
    feature_index: int
    splits: int
    gain: float
    split_rank: int
    gain_rank: int


def probability(margin: Column) -> Column:
    """Convert a margin (log-odds) to the positive-class probability."""
    return sigmoid(
        F.greatest(F.least(margin, F.lit(MARGIN_LIMIT)), F.lit(-MARGIN_LIMIT))
    )


class BoostedModel(Model):
    """A gradient-boosted classifier whose `transform` adds `score`, the positive-class probability.

    The input must contain the predictor columns. Nulls and unseen categories are supported.
    `restored_rounds` is the number of rounds that a resumed fit loaded from a checkpoint.

    `further_metrics` maps each additional metric to whether higher is better. Wherever a method accepts
    or returns a metric name, None means the primary metric. `decided_by` names the metric used to
    select the best round.
    """

    def __init__(
        self,
        predictors: Predictors,
        binning: Binning,
        base_margin: float,
        higher_is_better: bool = True,
        rounds: Sequence[BoostingRound] = (),
        further_metrics: Mapping[str, bool] | None = None,
        decided_by: str | None = None,
    ):
        super().__init__()
        self.predictors = predictors
        self.binning = binning
        self.base_margin = base_margin
        self.higher_is_better = higher_is_better
        self.rounds = list(rounds)
        self.further_metrics = dict(further_metrics or {})
        self.decided_by = decided_by
        self.restored_rounds = 0

    def best_round(self) -> int:
        """Return the earliest round (1-based) with the best validation metric, or the last without validation."""
        return self._best_round_by(self.decided_by)

    def stalled_metrics(self, patience: int) -> list[str | None]:
        """Return the metrics that have not improved on the validation set for at least `patience` rounds."""
        names = [None, *self.further_metrics]
        return [
            name
            for name in names
            if len(self.rounds) - self._best_round_by(name) >= patience
        ]

    def _best_round_by(self, metric_name: str | None) -> int:
        values = [
            _get_metric_values(round_, metric_name).get("valid")
            for round_ in self.rounds
        ]
        if not values or None in values:
            return len(values)
        higher_is_better = self.further_metrics.get(metric_name, self.higher_is_better)
        return 1 + values.index(max(values) if higher_is_better else min(values))

    def best_metric(self) -> float:
        """Return the primary validation metric at the best round."""
        return self.rounds[self.best_round() - 1].metrics["valid"]

    def first(self, num_trees: int) -> BoostedModel:
        """Return a model truncated to the first `num_trees` trees."""
        if not 0 <= num_trees <= len(self.rounds):
            raise ValueError(f"asked for {num_trees} trees of {len(self.rounds)}")
        return BoostedModel(
            self.predictors,
            self.binning,
            rounds=self.rounds[:num_trees],
            **self._plain_fields(),
        )

    def _plain_fields(self) -> dict:
        names = ("base_margin", "higher_is_better", "further_metrics", "decided_by")
        return {name: getattr(self, name) for name in names}

    def best(self) -> BoostedModel:
        """Return a model truncated after the best round."""
        return self.first(self.best_round())

    def margin(self) -> Column:
        """Return an expression that computes the log-odds from the predictor columns."""
        trees = [round_.tree for round_ in self.rounds]
        return self.base_margin + sum_of_trees(
            trees, self.binning, self.binning.codes()
        )

    def score(self) -> Column:
        """Return an expression that computes the positive-class probability from the predictor columns."""
        return probability(self.margin())

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumn("score", self.score())

    def history(self, metric_name: str | None = None) -> list[Measurement]:
        """Return a metric's value after each round for every evaluated dataset split."""
        best_round = self.best_round()
        return [
            Measurement(
                split_name,
                round_no,
                round_.learning_rate,
                value,
                round_no == best_round,
            )
            for round_no, round_ in enumerate(self.rounds, start=1)
            for split_name, value in _get_metric_values(round_, metric_name).items()
        ]

    def importances(self) -> list[FeatureImportance]:
        """Return feature importances in predictor order, which also breaks ties in rank."""
        names = self.predictors.names
        split_counts = dict.fromkeys(names, 0)
        gains = dict.fromkeys(names, 0.0)
        for split in (
            split for round_ in self.rounds for split in round_.tree.splits()
        ):
            split_counts[split.predictor] += 1
            gains[split.predictor] += split.gain
        split_ranks = _rank_descending(split_counts)
        gain_ranks = _rank_descending(gains)
        return [
            FeatureImportance(
                name,
                index,
                split_counts[name],
                gains[name],
                split_ranks[name],
                gain_ranks[name],
            )
            for index, name in enumerate(names)
        ]

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the model to a new folder, staging the files so that a partial write is never visible."""
        with files.ManagedFolder(
            spark, files.parent(folder), "_draft"
        ) as staging_folder:
            staging_path = staging_folder.child("model")
            metadata = {
                "predictors": asdict(self.predictors),
                "binning": asdict(self.binning),
            }
            files.write_json(
                spark,
                files.join(staging_path, MODEL_FILE),
                metadata | self._plain_fields(),
            )
            for round_no in range(1, len(self.rounds) + 1):
                self.save_round(spark, staging_path, round_no)
            files.publish(spark, staging_path, folder)

    def save_round(self, spark: SparkSession, folder: str, round_no: int) -> None:
        """Append round `round_no` (1-based) to a saved model that contains the preceding rounds."""
        path = files.join(folder, TREES_FOLDER, f"{round_no:06d}.json")
        files.write_json(spark, path, asdict(self.rounds[round_no - 1]))

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> BoostedModel:
        """Load a saved model."""
        metadata = files.read_json(spark, files.join(folder, MODEL_FILE))
        rounds = []
        for filename in files.list_names(spark, files.join(folder, TREES_FOLDER)):
            round_data = files.read_json(
                spark, files.join(folder, TREES_FOLDER, filename)
            )
            rounds.append(
                BoostingRound(Node.from_dict(round_data.pop("tree")), **round_data)
            )
        predictors = Predictors(**metadata.pop("predictors"))
        binning = Binning(**metadata.pop("binning"))
        return cls(predictors, binning, rounds=rounds, **metadata)


def _get_metric_values(
    round_: BoostingRound, metric_name: str | None
) -> dict[str, float]:
    return (
        round_.metrics if metric_name is None else round_.further.get(metric_name, {})
    )


def _rank_descending(values: Mapping[str, float]) -> dict[str, int]:
    sorted_names = sorted(values, key=values.get, reverse=True)
    return {name: rank for rank, name in enumerate(sorted_names, start=1)}
