"""Exact deduplication: group by a 128-bit hash, then compare bytes within each group."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickloom.llm.common.documents import (
    doc_id,
    document,
    deduplicate_kept_documents,
    text_or_empty,
)
from clickloom.llm.common.joins import BloomFilter, join_skewed_groups
from clickloom.runtime.scratch import ScratchFolder


def md5_bytes(content: Column) -> Column:
    """Return the binary 128-bit MD5 digest used as the grouping key."""
    return F.unhex(F.md5(content))


def find_exact_duplicates(
    docs: DataFrame,
    normalize: Callable[[Column], Column] | None = None,
    keep: str = "smallest",
    carry: Sequence[Column] = (),
    hash_of: Callable[[Column], Column] = md5_bytes,
) -> DataFrame:
    """Return `doc_id`, `keep_id`, `group_size`, `kept` and the `carry` columns for every row.

    Texts are duplicates if they are byte-identical after `normalize`. Each group keeps the row with the
    smallest id, or the largest if `keep="largest"`.

    Rows are first grouped by hash alone. Texts with a repeated hash are then reread and compared, with
    each task shuffling one copy of each distinct text. On a hash collision, the affected rows are
    regrouped by their bytes.

    Null and empty texts are equal. Repeated rows all count toward `group_size`, and exactly one row per
    group is `kept`. A null id is kept only if its group has no non-null id. Empty input gives empty output.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError(f"keep must be 'smallest' or 'largest', not {keep!r}")
    content = (normalize(text_or_empty()) if normalize else text_or_empty()).cast(
        "binary"
    )
    texts = docs.select(
        doc_id(), content.alias("content"), F.struct(doc_id(), *carry).alias("carried")
    )
    texts = texts.withColumn("key", hash_of(F.col("content")))

    scratch = ScratchFolder(docs.sparkSession, "exact-copies")
    rows, groups = _group_duplicates(texts, keep, scratch)
    collisions = scratch.keep(
        _find_hash_collisions(texts, join_skewed_groups(rows, groups, "key"))
    )
    if not collisions.isEmpty():
        resolved_key = F.when(F.col("members").isNull(), F.col("key")).otherwise(
            F.concat("key", "content")
        )
        rekeyed = join_skewed_groups(texts, collisions, "key", "left").withColumn(
            "key", resolved_key
        )
        rows, groups = _group_duplicates(rekeyed, keep, scratch)

    is_unique = F.col("members").isNull()
    return join_skewed_groups(rows, groups, "key", "left").select(
        "doc_id",
        F.when(is_unique, F.col("doc_id"))
        .otherwise(F.col("keeper.doc_id"))
        .alias("keep_id"),
        F.coalesce("members", F.lit(1)).alias("group_size"),
        (is_unique | (F.col("row") == F.col("keeper.row"))).alias("kept"),
        *(F.col("carried")[name].alias(name) for name in docs.select(*carry).columns),
    )


def drop_exact_duplicates(
    docs: DataFrame,
    normalize: Callable[[Column], Column] | None = None,
    keep: str = "smallest",
) -> DataFrame:
    """Return the rows that `find_exact_duplicates` marks as `kept`, with all columns unchanged."""
    return deduplicate_kept_documents(
        docs, find_exact_duplicates(docs, normalize, keep, carry=[document()])
    )


def _group_duplicates(
    texts: DataFrame, keep: str, scratch: ScratchFolder
) -> tuple[DataFrame, DataFrame]:
    """Return the rows with row ids and no text, and the size and representative of each duplicate group."""
    indexed = texts.select(
        "doc_id", "key", "carried", F.monotonically_increasing_id().alias("row")
    )
    rows = scratch.keep(indexed)
    if keep == "smallest":
        representative = F.min(
            F.struct(F.col("doc_id").isNull().alias("rank"), "doc_id", "row")
        )
    else:
        representative = F.max(F.struct("doc_id", "row"))
    groups = rows.groupBy("key").agg(
        F.count("*").alias("members"), representative.alias("keeper")
    )
    return rows, scratch.keep(groups.filter(F.col("members") > 1))


def _find_hash_collisions(texts: DataFrame, duplicates: DataFrame) -> DataFrame:
    """Return the hash keys in `duplicates` that map to multiple distinct texts, with their row counts."""
    candidates = BloomFilter(duplicates, "doc_id").possible(texts)
    content_counts = candidates.groupBy("key", "content").count()
    key_stats = content_counts.groupBy("key").agg(
        F.sum("count").alias("members"), F.count("*").alias("variants")
    )
    return key_stats.filter(F.col("variants") > 1).drop("variants")
