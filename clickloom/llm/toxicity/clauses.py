"""Match document clauses against the abuse grammar."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from clickloom.llm.common.batches import slice_text_batches
from clickloom.llm.toxicity.grammar import (
    INSULT,
    QUOTE,
    STOP,
    VIOLENCE,
    build_abuse_grammar,
)
from clickloom.llm.toxicity.lexicon import Lexicon, split_tokens
from clickloom.llm.toxicity.transducers import Transducer


def match_clauses(texts_df: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Map (key, text) rows to (key, n_tokens, evidence, clauses), where `key` is a long.

    `clauses` contains the weight and lowercased tokens of every clause that matches the grammar, and
    `evidence` is the sum of those weights.
    """
    grammar = build_abuse_grammar()
    clauses_type = pa.list_(pa.struct({"weight": pa.float64(), "text": pa.string()}))

    def match_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            token_counts, matches = score_clauses(batch["text"], lexicon, grammar)
            yield pa.record_batch(
                {
                    "key": batch["key"],
                    "n_tokens": token_counts,
                    "evidence": [
                        sum((weight for weight, _ in clauses), 0.0)
                        for clauses in matches
                    ],
                    "clauses": pa.array(matches, clauses_type),
                }
            )

    schema = "key long, n_tokens long, evidence double, clauses array<struct<weight: double, text: string>>"
    return texts_df.select("key", "text").mapInArrow(match_batches, schema)


def score_clauses(
    texts: pa.Array, lexicon: Lexicon, grammar: Transducer
) -> tuple[np.ndarray, list[list[tuple[float, str]]]]:
    """Return each text's token count and its matched clauses as (weight, tokens) pairs.

    A clause ends at a full stop, semicolon, question mark, exclamation mark or line break. A quotation
    may span clauses but not lines. Only clauses containing an insult or a violent word can match,
    so all others are skipped.
    """
    tokens, vocabulary, token_ids = split_tokens(texts)
    vocab_symbols, vocab_strengths = lexicon.classify(vocabulary)
    symbols = vocab_symbols[token_ids]
    quotes = np.flatnonzero(symbols == QUOTE)
    stops = np.flatnonzero(symbols == STOP)
    line_ends = stops[token_ids[stops] == pc.index(vocabulary, "\n").as_py()]
    clause_starts, line_starts = (
        np.sort(np.append(tokens.bounds, ends + 1)) for ends in (stops, line_ends)
    )

    cue_positions = np.flatnonzero((symbols == INSULT) | (symbols == VIOLENCE))
    candidate_clauses = np.unique(
        np.searchsorted(clause_starts, cue_positions, "right") - 1
    )
    starts = clause_starts[candidate_clauses]
    ends = clause_starts[candidate_clauses + 1]
    clause_line_starts = line_starts[np.searchsorted(line_starts, starts, "right") - 1]
    open_quotes = (
        np.searchsorted(quotes, starts) - np.searchsorted(quotes, clause_line_starts)
    ) % 2
    text_indices = np.searchsorted(tokens.bounds, starts, "right") - 1

    token_strings = tokens.strings()
    matches = [[] for _ in range(len(texts))]
    for text_index, start, end, in_quote in zip(
        text_indices, starts, ends, open_quotes
    ):
        input_symbols = [QUOTE] * in_quote + symbols[start:end].tolist()
        weight = grammar.total_weight(
            input_symbols,
            [1.0] * in_quote + vocab_strengths[token_ids[start:end]].tolist(),
        )
        if weight:
            matches[text_index].append(
                (weight, " ".join(token_strings[start:end].to_numpy(False)).strip())
            )
    return tokens.counts, matches
