"""Two baseline models on the raw ids and click hour, used to benchmark the engineered features."""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.ml.boosting import BoostedTrees
from clickloom.ml.model import BoostedModel
from clickloom.ml.predictors import Predictors
from clickloom.ml.settings import (
    CATEGORICAL_BASELINE,
    NUMERIC_BASELINE,
    BoostingSettings,
)
from clickloom.runtime import files
from clickloom.runtime.parallel import run_concurrently
from clickloom.runtime.scratch import ScratchFolder
from clickloom.schema import COLUMN_TYPES, ID_COLUMNS, LABEL
from clickloom.sources.csv_files import read_inferred
from clickloom.sources.score_files import check_same_ids, write_filled_template

BASELINE_COLUMNS = (*ID_COLUMNS, "click_hour")


@dataclass(frozen=True)
class Baseline:
    """A baseline configuration: the encoding of its six predictors and its boosting settings."""

    predictors: Predictors
    settings: BoostingSettings

    def with_rounds(self, rounds: int) -> Baseline:
        """Return a copy with the given number of boosting rounds."""
        return replace(self, settings=self.settings.with_rounds(rounds))

    def fit(self, train_df: DataFrame) -> BoostedModel:
        """Fit a model on a DataFrame containing the predictors, the label and a unique `row_id`."""
        return BoostedTrees(self.predictors, self.settings, LABEL).fit(train_df)

    def run(
        self,
        spark: SparkSession,
        train_path: str,
        test_path: str,
        template_path: str,
        output_path: str,
        single_file: bool = False,
    ) -> BoostedModel:
        """Fit the baseline, score the test clicks and write the filled template to `output_path`.

        All three inputs are CSV with a header, and `output_path` must not exist. The job fails before
        training if the template ids do not match the test click ids.
        """
        files.require_absent(spark, output_path)
        with ScratchFolder(spark, "baseline") as scratch:
            read_csv = partial(read_inferred, spark, scratch=scratch)

            def read_training_data() -> DataFrame:
                df = select_baseline_input(read_csv(train_path), LABEL)
                return scratch.keep(
                    df.withColumn("row_id", F.monotonically_increasing_id())
                )

            train_df, test_df, template_df = run_concurrently(
                spark,
                [
                    read_training_data,
                    lambda: scratch.keep(
                        select_baseline_input(read_csv(test_path), "click_id")
                    ),
                    lambda: scratch.keep(
                        read_csv(template_path).select(_cast_click_column("click_id"))
                    ),
                ],
            )
            check_same_ids(template_df, test_df)
            model = self.fit(train_df)
            write_filled_template(
                template_df, model.transform(test_df), output_path, single_file
            )
        return model


BASELINES = {
    "categorical": Baseline(
        Predictors(BASELINE_COLUMNS, BASELINE_COLUMNS), CATEGORICAL_BASELINE
    ),
    "numeric": Baseline(Predictors(BASELINE_COLUMNS), NUMERIC_BASELINE),
}


def select_baseline_input(clicks_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Select only the six predictors and `extra_columns`, to prevent label leakage."""
    hour = F.hour(_cast_click_column("click_time")).alias("click_hour")
    return clicks_df.select(
        *map(_cast_click_column, ID_COLUMNS),
        hour,
        *map(_cast_click_column, extra_columns),
    )


def read_baseline_input(
    spark: SparkSession, path: str, *extra_columns: str
) -> DataFrame:
    """Read CSV click files with schema inference and apply `select_baseline_input`."""
    return select_baseline_input(read_inferred(spark, path), *extra_columns)


def _cast_click_column(column: str) -> Column:
    """Widen a click column to its canonical type, since inferred types vary with the data."""
    return F.col(column).cast(COLUMN_TYPES[column])
