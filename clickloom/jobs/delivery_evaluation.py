"""Evaluate a saved model on newly delivered, labelled click files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.ml.metrics import roc_auc
from clickloom.ml.model import BoostedModel
from clickloom.operators.lookups import KeyedTable, join_keyed_tables
from clickloom.plans.click_log import (
    union_clicks,
    is_labelled,
    select_features,
    with_calendar,
)
from clickloom.plans.feature_sets import get_feature_set_for
from clickloom.runtime import files
from clickloom.runtime.outputs import JobOutputs
from clickloom.runtime.scratch import ScratchFolder
from clickloom.schema import LABEL, LABELLED_COLUMNS
from clickloom.sources.deliveries import ingest


def evaluate_delivery(
    model_dir: str, history_df: DataFrame, input_dir: str, output_dir: str
) -> DataFrame:
    """Score the valid records in `input_dir` without retraining, and return the scores table.

    Like all clicks to be scored, the delivered clicks are appended to the log after the labelled
    `history_df`. Each output row has its file name, label, predictors and `score`, plus the per-file
    `file_auc` and the overall `delivery_auc`. An AUC is null if either class is missing. Writes the
    `scores` table and a `quarantine` table of malformed records to `output_dir`.
    """
    spark = history_df.sparkSession
    scores_path = files.join(output_dir, "scores")
    outputs = JobOutputs(spark, scores_path, files.join(output_dir, "quarantine"))
    if not outputs.finish_stopped_run():
        model = BoostedModel.load(spark, model_dir)
        with outputs.drafts() as (scores_staging, quarantine_staging), ScratchFolder(
            spark, "delivery"
        ) as scratch:
            log_df = union_clicks(
                history_df,
                ingest(spark, input_dir, scratch.child("clicks"), quarantine_staging),
            )
            features = get_feature_set_for(model.predictors).features
            features_df = select_features(
                log_df, features, "file_name", *LABELLED_COLUMNS
            )
            delivery_df = with_calendar(features_df.filter(~is_labelled()))
            columns = ["row_id", "file_name", LABEL, *model.predictors.names, "score"]
            scored_df = scratch.keep(model.transform(delivery_df).select(columns))
            _with_auc_columns(scored_df, scratch).write.parquet(scores_staging)
    return spark.read.parquet(scores_path)


def _with_auc_columns(scored_df: DataFrame, scratch: ScratchFolder) -> DataFrame:
    file_auc_df = roc_auc(scored_df, ["file_name"], label=LABEL).select(
        "file_name", F.col("auc").alias("file_auc")
    )
    delivery_auc = F.lit(roc_auc(scored_df, label=LABEL).first()["auc"]).cast("double")
    scored_df = join_keyed_tables(
        scored_df, [KeyedTable(["file_name"], scratch.keep(file_auc_df))]
    )
    return scored_df.withColumn("delivery_auc", delivery_auc)
