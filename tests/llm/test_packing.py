import itertools
import random
from collections import defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from clickloom.llm.packing import tokens
from clickloom.llm.packing.bin_slack import solve_subset_sum
from clickloom.llm.packing.sequences import (
    PackingSettings,
    pack_documents,
    explode_pieces,
)
from tests.llm.samples import EDGE_CASE_DOCUMENTS, to_sorted_tuples, prose
from tests.plans import get_physical_plan

EDGE_CASE_TEXTS = [
    "",
    " ",
    "It'S  ΟΔΟΣ é ́x y\x1cz",
    "a<|endoftext|>b <|ENDOFTEXT|>",
    prose(900, 1),
    "x^ ^",
]


def documents(lengths):
    return [
        (doc_id, np.arange(length - 1, dtype=np.uint32))
        for doc_id, length in enumerate(lengths)
    ]


@given(
    st.dictionaries(st.integers(1, 40), st.integers(1, 3), max_size=5),
    st.integers(0, 70),
)
@settings(deadline=None)
def test_subset_sum_solution_is_optimal(length_counts, capacity):
    combinations = itertools.product(
        *(
            range(0, length * count + 1, length)
            for length, count in length_counts.items()
        )
    )
    solution = solve_subset_sum(length_counts.items(), capacity)
    assert all(count <= length_counts[length] for length, count in solution.items())
    optimal_total = max(total for total in map(sum, combinations) if total <= capacity)
    assert sum(length * count for length, count in solution.items()) == optimal_total


def test_documents_that_fill_windows_exactly_are_not_split():
    windows = PackingSettings(end_id=2, capacity=100, max_slack=0).windows(
        documents([50, 40, 25, 25, 30, 30])
    )
    assert [[len(piece.ids) for piece in window] for window in windows] == [
        [50, 25, 25],
        [40, 30, 30],
    ]


@pytest.mark.parametrize(
    "lengths",
    [[51] * 300, [100, 200, 101, 1], random.Random(1).choices(range(1, 350), k=500)],
)
def test_only_last_window_may_exceed_max_slack(lengths):
    windows = list(
        PackingSettings(end_id=2, capacity=100, max_slack=3, pool_tokens=2000).windows(
            documents(lengths)
        )
    )
    assert all(
        97 <= sum(len(piece.ids) for piece in window) <= 100 for window in windows[:-1]
    )
    reconstructed = defaultdict(list)
    for piece in sorted(itertools.chain(*windows), key=lambda piece: piece.start):
        assert piece.start == len(reconstructed[piece.doc_id])
        reconstructed[piece.doc_id].extend(piece.ids)
    assert reconstructed == {doc_id: [*ids, 2] for doc_id, ids in documents(lengths)}


def test_full_cache_still_admits_recurring_words(tokenizer_file, monkeypatch):
    encoder = tokens.TextEncoder(
        Path(tokenizer_file).read_text(encoding="utf-8"), memo_bytes=2000
    )
    cache_misses = []
    original_encode_words = encoder._encode_words

    def spy_encode_words(words):
        cache_misses.extend(words.to_pylist())
        return original_encode_words(words)

    monkeypatch.setattr(encoder, "_encode_words", spy_encode_words)
    for step in range(60):
        rare_words = " ".join(f"w{step}x{i}" for i in range(10))
        encoder.encode(pa.array([rare_words, "latecomer" if step >= 30 else ""]))
    encoder.encode(pa.array(["w0x0"]))
    assert cache_misses.count("latecomer") <= 2
    assert cache_misses.count("w0x0") == 2


@pytest.mark.parametrize(
    ("name", "by_word"), [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
@pytest.mark.parametrize("memo_bytes", [500, tokens.CACHE_BYTES])
def test_token_ids_match_reference_tokenizer(tokenizer_file, name, by_word, memo_bytes):
    tokenizer_json = Path(tokenizer_file).with_name(name).read_text(encoding="utf-8")
    encoder = tokens.TextEncoder(tokenizer_json, memo_bytes)
    reference = Tokenizer.from_str(tokenizer_json)
    assert encoder.by_word == by_word
    for texts in (EDGE_CASE_TEXTS, EDGE_CASE_TEXTS[::-1]):
        ids, offsets = encoder.encode(pa.array(texts))
        result = [ids[start:stop].tolist() for start, stop in zip(offsets, offsets[1:])]
        assert result == [
            reference.encode(text, add_special_tokens=False).ids for text in texts
        ]


def test_every_token_of_edge_case_rows_is_packed_exactly_once(odd_docs, tokenizer_file):
    pieces = explode_pieces(
        pack_documents(odd_docs, tokenizer_file, PackingSettings(end_id=2))
    ).collect()
    tokenizer = Tokenizer.from_file(tokenizer_file)
    tokenized_docs = [
        (doc_id, tokenizer.encode(text or "", add_special_tokens=False).ids + [2])
        for doc_id, text in EDGE_CASE_DOCUMENTS
    ]
    assert to_sorted_tuples(
        (piece.doc_id, piece.doc_tokens, pos, token)
        for piece in pieces
        for pos, token in enumerate(
            np.frombuffer(piece.ids, "<u4").tolist(), piece.start
        )
    ) == to_sorted_tuples(
        (doc_id, len(ids), pos, token)
        for doc_id, ids in tokenized_docs
        for pos, token in enumerate(ids)
    )

    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert max(sequence_lengths.values()) == 4096


def test_packing_avoids_shuffle_and_handles_empty_input(spark, tokenizer_file):
    docs = spark.range(0).selectExpr("id AS doc_id", "string(id) AS text")
    sequences = pack_documents(docs, tokenizer_file, PackingSettings(end_id=2))
    assert "Exchange" not in get_physical_plan(sequences) and sequences.collect() == []
