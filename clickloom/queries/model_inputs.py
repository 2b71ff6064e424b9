"""Model inputs built from clicks: feature vectors, categorical encodings and class weights."""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.jobs.baselines import BASELINE_COLUMNS
from clickloom.ml.binning import Vocabularies
from clickloom.ml.settings import INSTALL_WEIGHTS
from clickloom.ml.weights import ClassCounts, ClassWeights
from clickloom.plans.click_log import ROW_KEY, is_labelled, read_log
from clickloom.plans.feature_sets import ACTIVE
from clickloom.plans.matrix import feature_matrix
from clickloom.queries.sql_parts import LOG_CTE, MATRIX_CTE
from clickloom.runtime.scratch import ScratchFolder
from clickloom.schema import LABEL
from clickloom.sources.tables import read_table

# The most frequent values get codes 0 to 98; all other values map to this code.
OTHER_CODE = 99


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble each click's 33 predictors into a vector (-1 for null) and return one column per slot."""
    predictors = ACTIVE.predictors
    vectors = predictors.assemble(feature_matrix(read_log(spark, data_dir)))
    slot_cols = (
        F.col("slots")[index].alias(f"f{index:02d}")
        for index in range(len(predictors.names))
    )
    return vectors.withColumn("slots", vector_to_array("features")).select(
        *ROW_KEY, F.col(LABEL).cast("double").alias("label"), *slot_cols
    )


_SLOT_COLUMNS_SQL = ", ".join(
    f"coalesce({name}, -1)::DOUBLE AS f{index:02d}"
    for index, name in enumerate(ACTIVE.predictors.names)
)
VECTOR_SLOTS_SQL = f"""
WITH {MATRIX_CTE}
SELECT source, row_id, is_attributed::DOUBLE AS label, {_SLOT_COLUMNS_SQL} FROM matrix
"""


def encode_categoricals(
    spark: SparkSession, data_dir: str, vocabulary_path: str | None = None
) -> DataFrame:
    """Encode the ID and hour columns as up to 100 codes each, ranked by frequency in labelled clicks only.

    The vocabularies are saved to `vocabulary_path`, which must not exist, for reuse on later clicks.
    """
    log = read_log(spark, data_dir).withColumnRenamed("hour", "click_hour")
    vocabularies = Vocabularies.fit(
        log.filter(is_labelled()), BASELINE_COLUMNS, OTHER_CODE
    )
    vocabularies.save(
        spark,
        vocabulary_path or ScratchFolder(spark, "codes").child("vocabularies.json"),
    )
    codes = (
        vocabularies.code(column, OTHER_CODE).alias(f"{column}_code")
        for column in BASELINE_COLUMNS
    )
    return log.select(*ROW_KEY, *codes)


_CODE_COLUMNS_SQL = ", ".join(
    f"""coalesce((
  SELECT least(code, 99) FROM (
    SELECT {column} AS id, row_number() OVER (ORDER BY count(*) DESC, {column}) - 1 AS code
    FROM clicks known WHERE source = 'train' AND {column} IS NOT NULL GROUP BY {column})
  WHERE id = clicks.{column}), 99)::INT AS {column}_code"""
    for column in BASELINE_COLUMNS
)
CATEGORY_CODES_SQL = f"""
WITH {LOG_CTE}, clicks AS (SELECT *, hour AS click_hour FROM log)
SELECT source, row_id, {_CODE_COLUMNS_SQL} FROM clicks
"""


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a fixed and a class-ratio weight for each labelled click to offset class imbalance."""
    labelled = read_table(spark, data_dir, "train_clicks")
    balanced_weights = ClassWeights.balancing(ClassCounts.of(labelled, LABEL))
    return labelled.select(
        "row_id",
        LABEL,
        INSTALL_WEIGHTS.of(F.col(LABEL)).alias("fixed_weight"),
        balanced_weights.of(F.col(LABEL)).alias("balanced_weight"),
    )


CLASS_WEIGHTS_SQL = """
WITH sized AS (SELECT *, count(*) OVER (PARTITION BY is_attributed) AS class_size FROM train_clicks)
SELECT row_id, is_attributed, (CASE is_attributed WHEN 1 THEN 200 ELSE 1 END)::DOUBLE AS fixed_weight,
  max(class_size) OVER () / class_size AS balanced_weight
FROM sized
"""
