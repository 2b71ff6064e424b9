"""Read corpus tables from a data directory, where each is stored as `<name>.parquet`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickloom.runtime import files

# Columns required by the jobs. Tables may have additional columns.
TABLE_SCHEMAS = {
    "documents": "doc_id bigint, text string",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}

# Spark's default batch sizes suit narrow rows. A batch of documents takes tens of megabytes, and each task
# holds several copies: in the reader, in transit to Python, and in the Python worker.
SMALL_BATCH_CONFIG = {
    "spark.sql.parquet.columnarReaderBatchSize": "256",
    "spark.sql.execution.arrow.maxBytesPerBatch": "7m",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table listed in `TABLE_SCHEMAS`, including any additional columns.

    Applies `SMALL_BATCH_CONFIG` to the session without overriding values that are already set.
    """
    for key, value in SMALL_BATCH_CONFIG.items():
        spark.conf.set(key, spark.conf.get(key, value))
    return spark.read.parquet(files.join(data_dir, f"{name}.parquet"))
