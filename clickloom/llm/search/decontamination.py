"""Find and remove documents that contain passages from an evaluation benchmark."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickloom.llm.common.documents import drop_documents
from clickloom.llm.search.index import get_indexed_documents, write_index
from clickloom.llm.search.phrases import find_phrases
from clickloom.runtime.scratch import ScratchFolder, materialize


@dataclass(frozen=True)
class ContaminationRule:
    """Criteria for flagging a document as contaminated.

    A word counts as a hit if it is covered by a `find_phrases` match with this window and slop.
    A document is contaminated if it has hits and they make up at least `percent` percent of its words.
    """

    window_words: int = 13
    slop: int = 0
    percent: int = 5


def find_contamination_in_index(
    index: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
) -> DataFrame:
    """Run the `find_contamination` check on a stored index, which can be reused across benchmarks."""
    doc_keys = ["segment", "slot"]
    preceding_rows = (
        Window.partitionBy(*doc_keys)
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    uncovered_start = F.greatest("start", F.max("stop").over(preceding_rows))
    hits = (
        find_phrases(index, benchmark, rule.window_words, rule.slop)
        .withColumn("new_words", F.greatest(F.col("stop") - uncovered_start, F.lit(0)))
        .groupBy(*doc_keys)
        .agg(
            F.sum("new_words").alias("n_hit"),
            F.sort_array(F.collect_set("item_id")).alias("item_ids"),
            F.sort_array(F.collect_list(F.struct("start", "stop", "item_id"))).alias(
                "matches"
            ),
        )
    )
    n_hit = F.coalesce("n_hit", F.lit(0))
    return (
        get_indexed_documents(index)
        .join(hits, doc_keys, "left")
        .select(
            "document.doc_id",
            "n_words",
            n_hit.alias("n_hit"),
            ((n_hit > 0) & (100 * n_hit >= rule.percent * F.col("n_words"))).alias(
                "contaminated"
            ),
            F.coalesce("item_ids", F.array()).alias("item_ids"),
            F.coalesce("matches", F.array()).alias("matches"),
            "document",
        )
    )


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Build a temporary index of `docs` and search it for passages from `benchmark` (item_id, text).

    Returns one row per input row with `doc_id`, `n_words`, `n_hit`, `contaminated`, the matched `item_ids`
    sorted lexicographically, `matches` as word ranges (start, stop, item_id), and the row key `document`.

    Null or empty text in either table has no words. Duplicate documents are each reported, and a null
    `doc_id` is preserved. Duplicate item ids count once. An item with a null id contributes hits but is
    omitted from `item_ids`. If the benchmark is empty, no document is contaminated.
    """
    with ScratchFolder(docs.sparkSession, "index") as scratch:
        index = write_index(docs, scratch.child("segments"))
        return materialize(find_contamination_in_index(index, benchmark, rule))


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Drop the rows flagged by `find_contamination`, preserving all columns."""
    return drop_documents(
        docs, find_contamination(docs, benchmark, rule).filter("contaminated")
    )
