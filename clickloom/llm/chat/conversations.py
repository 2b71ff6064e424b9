"""Render tables of chat turns as training text, and audit the result with a round-trip parse."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from clickloom.llm.chat.formats import INSTRUCT, ChatFormat, ControlStringEscaper
from clickloom.llm.common.documents import text_or_empty
from clickloom.llm.common.joins import join_skewed_groups
from clickloom.runtime.scratch import materialize

TURNS_PER_PART = 4096
_MAX_BATCH_ROWS = 256
_FORMATTED_SCHEMA = "conv_id long, part long, text string, loss_spans array<struct<start: long, stop: long>>"
_AUDIT_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
    }
)


def format_conversations(
    turns_df: DataFrame,
    chat_format: ChatFormat = INSTRUCT,
    add_generation_prompt: bool = False,
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Render `turns_df` (conv_id, turn, role, text) as (conv_id, part, text, loss_spans, is_whole).

    `loss_spans` are the ranges of `text` that the template marks for training, in code points. A
    conversation of up to `turns_per_part` turns produces one row, with part 0 and `is_whole` set to true.
    Longer conversations are split every `turns_per_part` turns, regardless of how the turns are numbered,
    which distributes them across tasks.

    A null role or text is treated as an empty string. Rows with duplicate turn numbers are all kept,
    ordered by role and text, and null turn numbers sort last. Rows with a null `conv_id` form a single
    conversation. Empty input produces empty output.
    """
    render = chat_format.renderer(add_generation_prompt)
    span_type = pa.list_(pa.struct({"start": pa.int64(), "stop": pa.int64()}))

    def render_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _split_batches(batches):
            conversations = (
                map(itemgetter("role", "text"), turns)
                for turns in batch["turns"].to_pylist()
            )
            texts, spans = zip(*map(render, conversations))
            yield pa.record_batch(
                [
                    batch["conv_id"],
                    batch["part"],
                    pa.array(texts),
                    pa.array(spans, span_type),
                ],
                ["conv_id", "part", "text", "loss_spans"],
            )

    def format_parts(df: DataFrame, is_whole: bool) -> DataFrame:
        grouped = df.groupBy(F.col("conversation.conv_id").alias("conv_id"), "part")
        parts_df = grouped.agg(F.sort_array(F.collect_list("turn")).alias("turns"))
        return parts_df.mapInArrow(render_batches, _FORMATTED_SCHEMA).withColumn(
            "is_whole", F.lit(is_whole)
        )

    turn = F.col("turn").cast("long")
    sortable_turn = F.struct(
        turn.isNull().alias("last"),
        turn.alias("turn"),
        text_or_empty("role"),
        text_or_empty(),
    )
    # Wrap the id in a struct to make the join key null-safe.
    join_key = F.struct(F.col("conv_id").cast("long").alias("conv_id"))
    df = turns_df.select(join_key.alias("conversation"), sortable_turn.alias("turn"))
    counts_df = df.groupBy("conversation").agg(F.count("*").alias("members"))
    joined_df = join_skewed_groups(
        df,
        materialize(counts_df.where(F.col("members") > turns_per_part)),
        "conversation",
        "left",
    )
    short_df = joined_df.where(F.isnull("members")).withColumn(
        "part", F.lit(0).cast("long")
    )
    long_df = _assign_parts(joined_df.where(F.isnotnull("members")), turns_per_part)
    return format_parts(short_df, is_whole=True).union(
        format_parts(long_df, is_whole=False)
    )


def _assign_parts(df: DataFrame, turns_per_part: int) -> DataFrame:
    """Return (conversation, turn, part), deriving the part from each turn's rank in its conversation.

    Turns are range-partitioned and sorted in parallel, and each partition's ranks are offset by the
    conversation's turn count in earlier partitions. The source partition id breaks ties, so duplicate
    rows can also spread across partitions.
    """
    sort_keys = ["conversation", "turn", "reader"]
    partitioned_df = df.withColumn("reader", F.spark_partition_id()).repartitionByRange(
        *sort_keys
    )
    range_id = F.spark_partition_id().alias("range")
    row_id = F.monotonically_increasing_id().alias("place")
    indexed_df = materialize(
        partitioned_df.sortWithinPartitions(*sort_keys).select(
            "conversation", "turn", range_id, row_id
        )
    )

    agg_exprs = [F.count("*").alias("size"), F.min("place").alias("low")]
    range_stats_df = indexed_df.groupBy("conversation", "range").agg(*agg_exprs)
    preceding_count = F.sum("size").over(
        Window.partitionBy("conversation").orderBy("range")
    ) - F.col("size")
    offsets_df = range_stats_df.select(
        "conversation", "range", (preceding_count - F.col("low")).alias("shift")
    )
    part = F.call_function(
        "div", F.col("place") + F.col("shift"), F.lit(turns_per_part)
    )
    return indexed_df.join(offsets_df, ["conversation", "range"]).select(
        "conversation", "turn", part.alias("part")
    )


def audit_conversations(
    formatted_df: DataFrame, chat_format: ChatFormat = INSTRUCT
) -> DataFrame:
    """Parse the output of `format_conversations` and return counts and checksums for each conversation.

    `turns_sha256` hashes role, newline, text and newline for each of the `n_turns` parsed turns.
    `loss_sha256` hashes the `loss_chars` code points in the loss spans, after unescaping. Comparing these
    with the source verifies that no text injected or dropped a turn. Unsplit conversations are audited
    without a shuffle. Hashing is order-dependent, so all parts of a split one stream through a single task.
    """
    parse_turns = chat_format.reader()
    unescape = ControlStringEscaper(chat_format.controls).unescape

    def summarize(conv_id: int | None, parts: Iterable[dict]) -> tuple:
        turns_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        n_turns = loss_chars = formatted_chars = 0
        for part in parts:
            text, turns = part["text"], parse_turns(part["text"])
            loss_text = "".join(
                unescape(text[span["start"] : span["stop"]])
                for span in part["loss_spans"]
            )
            turns_hash.update(
                "".join(f"{role}\n{content}\n" for role, content in turns).encode()
            )
            loss_hash.update(loss_text.encode())
            n_turns += len(turns)
            loss_chars += len(loss_text)
            formatted_chars += len(text)
        return (
            conv_id,
            n_turns,
            turns_hash.hexdigest(),
            loss_chars,
            loss_hash.hexdigest(),
            formatted_chars,
        )

    def audit(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (
            part for batch in _split_batches(batches) for part in batch.to_pylist()
        )
        summaries = (
            summarize(*conversation)
            for conversation in groupby(parts, itemgetter("conv_id"))
        )
        while chunk := list(islice(summaries, _MAX_BATCH_ROWS)):
            yield pa.RecordBatch.from_struct_array(
                pa.array(chunk, pa.struct(_AUDIT_SCHEMA))
            )

    schema = from_arrow_schema(_AUDIT_SCHEMA)
    split_df = (
        formatted_df.where(~F.col("is_whole"))
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
    )
    return (
        formatted_df.where("is_whole")
        .mapInArrow(audit, schema)
        .union(split_df.mapInArrow(audit, schema))
    )


def _split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), _MAX_BATCH_ROWS):
            yield batch[start : start + _MAX_BATCH_ROWS]
