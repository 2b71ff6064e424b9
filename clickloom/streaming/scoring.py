"""Score incoming clicks exactly once, using features computed from the labelled history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickloom.ml.boosting import BoostedTrees
from clickloom.ml.model import BoostedModel
from clickloom.ml.predictors import Predictors
from clickloom.ml.settings import NUMERIC_BASELINE, BoostingSettings
from clickloom.operators.features import Count, DistinctCount, names
from clickloom.operators.lookups import (
    KeyedTable,
    build_aggregate_tables,
    join_keyed_tables,
)
from clickloom.plans.click_log import with_calendar
from clickloom.runtime import files
from clickloom.runtime.scratch import ScratchFolder
from clickloom.schema import LABEL
from clickloom.store.incremental import IncrementalTables
from clickloom.streaming.job import StreamJob

HISTORY_FEATURES = (
    Count(("ip", "app")),
    Count(("app", "channel")),
    DistinctCount(("ip",), "channel"),
)
PREDICTORS = Predictors(
    ("app", "device", "os", "channel", "hour", *names(HISTORY_FEATURES))
)


class HistoryScorer:
    """Scores clicks with a model and its historical feature tables, loaded from one directory.

    Both are static, so a click's score does not depend on its arrival time or micro-batch.
    The feature tables are sorted by key, so a small batch reads only a few Parquet pages.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._tables = _read_history_tables(spark, folder)
        self.model = BoostedModel.load(spark, files.join(folder, "model"))

    @classmethod
    def build(
        cls,
        labelled_clicks: DataFrame,
        folder: str,
        settings: BoostingSettings = NUMERIC_BASELINE,
    ) -> HistoryScorer:
        """Compute features from the labelled clicks, fit a model, and save both to a new directory."""
        spark = labelled_clicks.sparkSession
        for feature in HISTORY_FEATURES:
            keys, aggregates = build_aggregate_tables(labelled_clicks, [feature])[0]
            KeyedTable(keys, aggregates.repartitionByRange(*keys)).write_sorted(
                files.join(folder, feature.name)
            )
        # The history is much larger than its feature tables, so sharing a shuffle helps even for two joins.
        enriched = join_keyed_tables(
            with_calendar(labelled_clicks),
            _read_history_tables(spark, folder),
            share_from=2,
        )
        examples = enriched.select("row_id", LABEL, *PREDICTORS.names)
        with ScratchFolder(spark, "examples") as scratch:
            model = BoostedTrees(PREDICTORS, settings, LABEL).fit(
                scratch.keep(examples)
            )
        model.save(spark, files.join(folder, "model"))
        return cls(spark, folder)

    def score(self, clicks: DataFrame) -> DataFrame:
        """Return each click's `click_id`, historical features and `score`. Unseen keys get null features."""
        enriched = join_keyed_tables(
            with_calendar(clicks), [table.matching(clicks) for table in self._tables]
        )
        return self.model.transform(enriched).select(
            "click_id", *names(HISTORY_FEATURES), "score"
        )


def _read_history_tables(spark: SparkSession, folder: str) -> list[KeyedTable]:
    paths = {
        feature.keys: files.join(folder, feature.name) for feature in HISTORY_FEATURES
    }
    return [KeyedTable(keys, spark.read.parquet(path)) for keys, path in paths.items()]


class StreamScoring(StreamJob):
    """Scores each micro-batch of unlabelled clicks and appends the results to a table."""

    def __init__(self, spark: SparkSession, root: str, scorer: HistoryScorer):
        super().__init__(spark, root)
        self._scorer = scorer
        self.tables = IncrementalTables(spark, self.tables_dir)

    def apply(self, batch: DataFrame, batch_label: str) -> None:
        with ScratchFolder(self.spark, "batch") as scratch, self.tables.batch(
            batch_label
        ) as pending:
            pending.write("scores", self._scorer.score(scratch.keep(batch)))

    def read(self) -> DataFrame:
        """Return the scores of all clicks processed so far."""
        return self.tables.read("scores")
