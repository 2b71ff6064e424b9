"""A positional inverted index, partitioned by document.

Each row of the index is a segment of complete documents, with these columns:

- `segment`: the segment id.
- `documents`, `word_counts`: the key and word count of each document.
- `terms`: the distinct words, with ASCII letters lowercased. Words are runs of letters, digits and
  non-ASCII characters.
- `postings`: the positions of each term in ascending order, relative to the start of the segment.

All postings for a document are stored in one row. Neither indexing nor searching shuffles postings,
and frequent terms do not skew row or task sizes.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.llm.common.batches import (
    to_list_array,
    sizes_to_offsets,
    slice_text_batches,
)
from clickloom.llm.common.documents import DOCUMENT_TYPE, document, text_or_empty
from clickloom.llm.common.words import NON_ALPHANUMERIC, Words

SEGMENT_BYTES = 4 << 20
POSITION_BITS = 32
_SEGMENT_SCHEMA = (
    f"documents array<{DOCUMENT_TYPE}>, word_counts array<long>, "
    "terms array<string>, postings array<array<int>>"
)
# Rows are megabytes wide, so check the page size after every row. Parquet v2 delta-encodes the positions.
_PARQUET_OPTIONS = {
    "parquet.block.size": 8 << 20,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 1,
    "parquet.writer.version": "v2",
    "parquet.enable.dictionary": False,
}


def write_index(
    docs: DataFrame, path: str, segment_bytes: int = SEGMENT_BYTES
) -> DataFrame:
    """Index all words in `docs` into a new Parquet directory and return the stored index.

    Null or empty text is indexed as a document with no words. Duplicate rows and rows with null ids are
    indexed normally. A text longer than `segment_bytes` gets its own segment.
    """

    def build_segments(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(_build_index_segment, slice_text_batches(batches, segment_bytes))

    segments = docs.select(document(), text_or_empty()).mapInArrow(
        build_segments, _SEGMENT_SCHEMA
    )
    index = segments.select(F.monotonically_increasing_id().alias("segment"), "*")
    index.write.options(**_PARQUET_OPTIONS).parquet(path)
    return read_index(docs.sparkSession, path)


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """Read an index written by `write_index`."""
    return spark.read.schema(f"segment long, {_SEGMENT_SCHEMA}").parquet(path)


def get_indexed_documents(index: DataFrame) -> DataFrame:
    """Return (segment, slot, document, n_words) for each document, uniquely keyed by segment and slot."""
    exploded_entries = F.posexplode(F.arrays_zip("documents", "word_counts")).alias(
        "slot", "entry"
    )
    entry = F.col("entry")
    return index.select("segment", exploded_entries).select(
        "segment",
        "slot",
        entry["documents"].alias("document"),
        entry["word_counts"].alias("n_words"),
    )


def tokenize_for_index(texts: pa.Array) -> Words:
    """Split texts into words using the index's tokenization rules."""
    return Words(texts, NON_ALPHANUMERIC)


def _build_index_segment(batch: pa.RecordBatch) -> pa.RecordBatch:
    words = tokenize_for_index(batch["text"])
    dict_encoded = words.strings().dictionary_encode()
    term_ids = dict_encoded.indices.to_numpy().astype(np.int64)
    positions = np.sort(term_ids << POSITION_BITS | np.arange(len(words))).astype(
        np.int32
    )
    columns = {
        "documents": batch["document"],
        "word_counts": pa.array(words.counts),
        "terms": dict_encoded.dictionary,
        "postings": to_list_array(sizes_to_offsets(np.bincount(term_ids)), positions),
    }
    return pa.record_batch(
        {
            name: to_list_array([0, len(values)], values)
            for name, values in columns.items()
        }
    )
