"""Predefined corpus jobs that run on a data directory with production settings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.llm.common.documents import doc_id, in_fold, lower_ascii, text_or_empty
from clickloom.llm.dedup.exact import find_exact_duplicates
from clickloom.llm.dedup.near import find_near_duplicates
from clickloom.llm.dedup.signatures import MinMaxHash
from clickloom.llm.html.extraction import extract_main_text
from clickloom.llm.lm.model import fit_class_model, score_documents
from clickloom.llm.packing.sequences import (
    PackingSettings,
    pack_documents,
    explode_pieces,
)
from clickloom.llm.quality.classifier import QualityModel, fit_quality, grade_documents
from clickloom.llm.search.decontamination import find_contamination
from clickloom.llm.sharding import ShardTree, assign_shards
from clickloom.llm.tables import read_table
from clickloom.llm.toxicity.scoring import fit_toxicity, score_toxicity
from clickloom.runtime.scratch import materialize

NUM_SHARDS = 8
TOXICITY_THRESHOLD = 0.3
PACKING_SETTINGS = PackingSettings(end_id=2, capacity=4096)
TOKENIZER_FILE = "word_bpe_49k.json"


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicates, ignoring ASCII case, and mark each group's largest (newest) id as kept."""
    digest = F.sha2(lower_ascii(text_or_empty()), 256).alias("text_sha256")
    return find_exact_duplicates(
        read_table(spark, data_dir, "documents"), lower_ascii, "largest", [digest]
    )


EXACT_DUPLICATES_SQL = """
WITH folded AS (
  SELECT doc_id,
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
  FROM documents)
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
  row_number() OVER (PARTITION BY text ORDER BY doc_id DESC NULLS LAST) = 1 AS kept,
  sha256(text) AS text_sha256
FROM folded WINDOW same AS (PARTITION BY text)"""


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and most toxic clause. A quarter of the labels is held out."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(2, 4)
    model = fit_toxicity(docs, read_table(spark, data_dir, "labels").filter(~held_out))
    return score_toxicity(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        F.size("clauses").alias("n_clauses"),
        F.array_max("clauses")["text"].alias("worst_clause"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    texts = extract_main_text(read_table(spark, data_dir, "pages"))
    return texts.select(
        "page_id",
        "url",
        "text",
        F.length("text").cast("long").alias("n_chars"),
        "by_host",
    )


def shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's location in eight shards, and its shard after adding a ninth in a new region.

    The id is the only shard key, as recorded in `law`. `size` is the text's byte length plus a separator.
    """
    text_bytes = text_or_empty().cast("binary")
    entries = read_table(spark, data_dir, "documents").select(
        doc_id(),
        (F.length(text_bytes).cast("long") + 1).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
    )
    entries = materialize(entries).withColumn("law", F.lit("key"))
    assignments = assign_shards(
        entries, ShardTree.regular(NUM_SHARDS), ties=["size", "text_crc32"]
    )
    return assignments.withColumn(
        "grown_shard", ShardTree.regular(NUM_SHARDS + 1).shard_of(F.col("doc_id"))
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents into connected components at 80% four-word shingle similarity."""
    components = find_near_duplicates(
        read_table(spark, data_dir, "documents"), MinMaxHash(shingle_words=4)
    )
    is_canonical = F.col("doc_id").eqNullSafe(F.col("component_id"))
    return components.select(
        "doc_id", "n_shingles", "component_id", is_canonical.alias("kept")
    )


def fit_quality_from_labels(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Fit a three-grade model: 0 for low quality, 1 for good quality but toxic, 2 for other good quality."""
    grade = F.when(F.col("quality") == 0, 0).when(
        F.col("quality") == 1, 2 - F.zeroifnull("toxic")
    )
    return fit_quality(docs, labels.select("doc_id", grade.alias("grade")), levels=3)


def quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's expected grade and P(grade >= 1). A quarter of the labels is held out."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(2, 4)
    model = fit_quality_from_labels(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    return grade_documents(docs, model).withColumn("held_out", held_out)


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 13-grams, and summarize the matched items."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a class-based trigram model. A seventh of the documents is held out."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(2, 7)
    model = fit_class_model(docs.filter(~held_out))
    return score_documents(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def build_piece_manifest(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into sequences of 4,096 tokens, and list each piece with a checksum of its ids.

    `tokenizer_dir` must contain `TOKENIZER_FILE` and defaults to the `TOKENIZER_DIR` environment variable.
    """
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    return explode_pieces(
        pack_documents(docs, tokenizer_file, PACKING_SETTINGS)
    ).select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `build_piece_manifest` on all documents."""
    return build_piece_manifest(read_table(spark, data_dir, "documents"))
