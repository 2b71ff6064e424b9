"""Build document keys and apply keep/drop decisions to a DataFrame.

A document's key combines its id with a hash of its text. This prevents a decision from being applied
to the wrong row when an id is null or shared by different texts.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickloom.llm.common.joins import BloomFilter
from clickloom.runtime.scratch import materialize

DOCUMENT_TYPE = "struct<doc_id: bigint, text_hash: bigint>"


def doc_id() -> Column:
    """Return the `doc_id` column cast to long."""
    return F.col("doc_id").cast("long").alias("doc_id")


def text_or_empty(column: str = "text") -> Column:
    """Return the column cast to string, with nulls replaced by empty strings."""
    return F.coalesce(F.col(column).cast("string"), F.lit("")).alias(column)


def document() -> Column:
    """Return the composite document key as a `DOCUMENT_TYPE` struct."""
    return F.struct(doc_id(), F.xxhash64(text_or_empty()).alias("text_hash")).alias(
        "document"
    )


def lower_ascii(text: Column) -> Column:
    """Lowercase A-Z only, using the much faster `lower` when the text is all ASCII."""
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        translated
    )


def in_fold(fold: int, num_folds: int) -> Column:
    """Return whether the CRC-32 of the id as a string, modulo `num_folds`, equals `fold`."""
    return F.coalesce(
        F.crc32(doc_id().cast("string").cast("binary")) % num_folds == fold,
        F.lit(False),
    )


def drop_documents(docs: DataFrame, drop_keys: DataFrame) -> DataFrame:
    """Drop the rows of `docs` whose key appears in `drop_keys.document`, preserving all columns."""
    drop_keys = materialize(drop_keys.select("document"))
    unmatched, candidates = _split_by_bloom_filter(docs, drop_keys)
    return unmatched.union(
        candidates.join(drop_keys, "document", "left_anti").select("row.*")
    )


def deduplicate_kept_documents(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return one row of `docs`, with all columns, per `document` that any decision marks as `kept`.

    Among rows with the same id and text, keep the one whose JSON representation sorts first.
    """
    doc_stats = decisions.groupBy("document").agg(
        F.bool_or("kept").alias("kept"), F.count("*").alias("rows")
    )
    affected_keys = materialize(doc_stats.filter(~F.col("kept") | (F.col("rows") > 1)))
    unmatched, candidates = _split_by_bloom_filter(docs, affected_keys)
    deduplicated = candidates.groupBy("document").agg(
        F.min_by("row", F.to_json("row")).alias("row")
    )
    retained = deduplicated.join(
        affected_keys.filter(~F.col("kept")), "document", "left_anti"
    )
    return unmatched.union(retained.select("row.*"))


def _split_by_bloom_filter(
    docs: DataFrame, keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split `docs`, without shuffling it, into definite non-matches and (document, row) candidates for `keys`."""
    bloom_filter = BloomFilter(keys.select("document.doc_id"), "doc_id")
    keyed_docs = docs.select(doc_id(), document(), F.struct("*").alias("row"))
    return bloom_filter.impossible(keyed_docs).select("row.*"), bloom_filter.possible(
        keyed_docs
    ).drop("doc_id")


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, label_col: str, max_rows: int
) -> DataFrame:
    """Return (draw, label, text) for up to `max_rows` labelled ids, sampled by smallest id hash (`draw`).

    Null ids and null labels are excluded. Each id appears once, with its minimum label and minimum text.
    """
    texts = docs.select(doc_id(), text_or_empty())
    valid_labels = labels.select(
        doc_id(), F.col(label_col).cast("int").alias("label")
    ).dropna()
    sampled_labels = (
        valid_labels.groupBy("doc_id")
        .agg(F.min("label").alias("label"))
        .join(texts.select("doc_id").distinct(), "doc_id", "left_semi")
        .withColumn("draw", F.xxhash64("doc_id"))
        .orderBy("draw")
        .limit(max_rows)
    )
    return (
        texts.join(F.broadcast(sampled_labels), "doc_id")
        .groupBy("draw", "label")
        .agg(F.min("text").alias("text"))
    )
