"""Pipeline that turns raw documents into packed training sequences.

Quality filtering runs first because later stages cost more per document. Exact deduplication precedes
near-deduplication, and packing runs last. Each stage is a function of (spark, docs, data directory). All
but the last filter rows and leave the columns unchanged; see the operators' docstrings for how they
handle nulls, empty texts and duplicate rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickloom.llm.common.documents import lower_ascii
from clickloom.llm.dedup.exact import drop_exact_duplicates
from clickloom.llm.dedup.near import drop_near_duplicates
from clickloom.llm.quality.classifier import select_by_quality
from clickloom.llm.queries import build_piece_manifest, fit_quality_from_labels
from clickloom.llm.search.decontamination import drop_contaminated
from clickloom.llm.tables import read_table
from clickloom.runtime.scratch import ScratchFolder


def without_junk(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit the quality classifier on the labelled documents, then drop low-quality and blank documents."""
    return select_by_quality(
        docs, fit_quality_from_labels(docs, read_table(spark, sf_dir, "labels"))
    )


def without_exact_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping the document with the largest id."""
    return drop_exact_duplicates(docs, lower_ascii, keep="largest")


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id per connected component of near-duplicates (5-word shingle similarity >= 0.8)."""
    return drop_near_duplicates(docs)


def without_benchmark_text(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents in which at least 5% of the text overlaps the benchmark."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into sequences and return a manifest of each document piece's position."""
    return build_piece_manifest(docs)


STAGES = [
    ("quality", without_junk),
    ("exact_dedup", without_exact_copies),
    ("near_dedup", without_near_copies),
    ("decontamination", without_benchmark_text),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`.

    Each stage's output is saved as Parquet in the checkpoint directory and deleted once the next is written.
    """
    docs = read_table(spark, sf_dir, "documents")
    previous_scratch = None
    for name, stage in STAGES:
        scratch = ScratchFolder(spark, name)
        docs = scratch.keep(stage(spark, docs, sf_dir))
        if previous_scratch:
            previous_scratch.remove()
        previous_scratch = scratch
    return docs
