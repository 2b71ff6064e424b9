"""Tokenize documents and pack them into training sequences, in one pass and without a shuffle."""

from __future__ import annotations

import itertools
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.llm.common.batches import slice_text_batches
from clickloom.llm.common.documents import doc_id, text_or_empty
from clickloom.llm.packing.bin_slack import Piece, PiecePool
from clickloom.llm.packing.tokens import TextEncoder

ID_BYTES = 4
POOL_PIECES = 100_000
_ENCODE_BATCH_BYTES = 2 << 20
_WINDOWS_PER_BATCH = 64
_PIECE_FIELDS = ("doc_id", "doc_tokens", "start", "length", "offset")
_SEQUENCE_SCHEMA = f"ids binary, pieces array<struct<{', '.join(f'{name}: long' for name in _PIECE_FIELDS)}>>"


@dataclass(frozen=True)
class PackingSettings:
    """Settings for packing documents into sequences.

    Each document is encoded as its token ids followed by `end_id`. A document longer than `capacity` is
    split into full sequences, and its remainder is packed like a short document. Each task buffers up to
    `pool_tokens` tokens to select from. Pieces are only split further when the best selection leaves more
    than `max_slack` positions unused, so only a task's last sequence can have more padding than that.
    """

    end_id: int
    capacity: int = 4096
    max_slack: int = 32
    pool_tokens: int = 8_000_000

    def __post_init__(self):
        if (
            not 0 < self.capacity <= min(self.pool_tokens, POOL_PIECES)
            or self.max_slack < 0
        ):
            raise ValueError(
                "capacity must be positive and fit in the pool, and max_slack not negative"
            )

    def windows(
        self, documents: Iterable[tuple[int | None, np.ndarray]]
    ) -> Iterator[list[Piece]]:
        """Pack a stream of (doc_id, token ids) pairs and yield the pieces of each sequence."""
        pool = PiecePool()
        for document_id, ids in documents:
            remainder = Piece(
                document_id, len(ids) + 1, 0, np.append(ids, np.uint32(self.end_id))
            )
            while len(remainder.ids) > self.capacity:
                full_piece, remainder = remainder.cut(self.capacity)
                yield [full_piece]
            pool.add(remainder._replace(ids=remainder.ids.copy()))
            while pool.tokens > self.pool_tokens or pool.pieces > POOL_PIECES:
                yield pool.fill(self.capacity, self.max_slack)
        while pool.pieces:
            yield pool.fill(self.capacity, self.max_slack)


def pack_documents(
    docs: DataFrame, tokenizer_file: str, settings: PackingSettings
) -> DataFrame:
    """Return one row per packed sequence, with its `sequence_id`, unpadded `ids` and `pieces`.

    `ids` holds little-endian unsigned 32-bit integers. Each piece records its `length`, its `offset` in
    the sequence, and its `start` offset in document `doc_id`, which has `doc_tokens` tokens. Sequence ids
    are unique but not consecutive. Which documents share a sequence depends on the input partitioning,
    so write the result before shuffling it. `tokenizer_file` only needs to exist on the driver.

    Null or empty text is encoded as the end id alone. Duplicate rows are each packed, and null ids are
    preserved. Pieces of equal length are packed in LIFO order. Empty input produces no sequences.
    """
    # Python workers reuse broadcast values across tasks, which also preserves the encoder's word cache.
    tokenizer_state = {"json": Path(tokenizer_file).read_text(encoding="utf-8")}
    broadcast_state = docs.sparkSession.sparkContext.broadcast(tokenizer_state)

    def pack_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if "encoder" not in broadcast_state.value:
            broadcast_state.value["encoder"] = TextEncoder(
                broadcast_state.value["json"]
            )
        windows = settings.windows(
            _encode_documents(batches, broadcast_state.value["encoder"])
        )
        while window_batch := list(itertools.islice(windows, _WINDOWS_PER_BATCH)):
            yield _to_record_batch(window_batch)

    sequences = docs.select(doc_id(), text_or_empty()).mapInArrow(
        pack_partition, _SEQUENCE_SCHEMA
    )
    return sequences.select(
        F.monotonically_increasing_id().alias("sequence_id"), "ids", "pieces"
    )


def explode_pieces(sequences: DataFrame) -> DataFrame:
    """Explode `pack_documents` output into one row per piece, with its `sequence_id` and slice of `ids`."""
    pieces = sequences.select("sequence_id", F.inline("pieces"), "ids")
    start_byte = F.col("offset") * ID_BYTES + 1
    num_bytes = F.col("length") * ID_BYTES
    return pieces.withColumn(
        "ids", F.substring("ids", start_byte.cast("int"), num_bytes.cast("int"))
    )


def _encode_documents(
    batches: Iterable[pa.RecordBatch], encoder: TextEncoder
) -> Iterator[tuple[int | None, np.ndarray]]:
    for batch in slice_text_batches(batches, _ENCODE_BATCH_BYTES):
        ids, offsets = encoder.encode(batch["text"])
        for row, document_id in enumerate(batch["doc_id"].to_pylist()):
            yield document_id, ids[offsets[row] : offsets[row + 1]]


def _to_record_batch(windows: list[list[Piece]]) -> pa.RecordBatch:
    ids = [
        np.concatenate([piece.ids for piece in window]).astype("<u4").tobytes()
        for window in windows
    ]
    pieces = [
        [
            (
                piece.doc_id,
                piece.doc_tokens,
                piece.start,
                len(piece.ids),
                end - len(piece.ids),
            )
            for piece, end in zip(
                window, itertools.accumulate(len(piece.ids) for piece in window)
            )
        ]
        for window in windows
    ]
    piece_type = pa.struct(dict.fromkeys(_PIECE_FIELDS, pa.int64()))
    return pa.record_batch(
        {"ids": ids, "pieces": pa.array(pieces, pa.list_(piece_type))}
    )
