"""Score click files with a previously saved model."""

from __future__ import annotations

from pyspark.sql import SparkSession

from clickloom.jobs.click_files import ClickFiles
from clickloom.ml.model import BoostedModel
from clickloom.plans.feature_sets import get_feature_set_for
from clickloom.plans.splits import DatasetSplits
from clickloom.runtime import files
from clickloom.runtime.scratch import ScratchFolder
from clickloom.sources.score_files import export_scores


def score_with_saved_model(
    spark: SparkSession,
    click_files: ClickFiles,
    model_dir: str,
    output_path: str,
    single_file: bool = False,
) -> None:
    """Score the test clicks and write the scores as gzipped CSV, preserving input order.

    The labelled clicks are read only because the test clicks' group features depend on them.
    """
    files.require_absent(spark, output_path)
    model = BoostedModel.load(spark, model_dir)
    feature_set = get_feature_set_for(model.predictors)
    with ScratchFolder(spark, "scoring") as scratch:
        splits = DatasetSplits(click_files.matrix(spark, feature_set, scratch).rows)
        export_scores(
            model.transform(splits.test), output_path, single_file=single_file
        )
