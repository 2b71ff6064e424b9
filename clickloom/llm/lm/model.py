"""Fit a class-based n-gram model to a corpus and score documents with it.

    P(word | history) = P(class of word | classes of history) * P(word | its class)

Each text is split on ASCII whitespace, with A-Z lowercased and an end-of-text token appended.
The vocabulary grows with the corpus, so it stays in a DataFrame. Only the most frequent words are
broadcast to the tasks; counts for the rest are looked up with a join.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.llm.common.batches import (
    to_list_array,
    sizes_to_offsets,
    lookup_indices,
    slice_text_batches,
)
from clickloom.llm.common.documents import doc_id, text_or_empty
from clickloom.llm.common.words import Words
from clickloom.llm.lm.counts import (
    ClusteringUnits,
    count_ngrams,
    count_words,
    encode_ngrams,
)
from clickloom.llm.lm.exchange import cluster_words_by_exchange
from clickloom.runtime.scratch import ScratchFolder, materialize

MAX_TABLE_CELLS = 1 << 25
_MAX_BROADCAST_WORD_LENGTH = 64
_SCORE_BATCH_BYTES = 4 << 20


@dataclass(frozen=True)
class ClassModelSettings:
    """Hyperparameters for the class-based model.

    The `clustered_words` most frequent words are clustered individually, and the rest in
    `suffix_groups` groups. Class transitions are smoothed toward the next lower order with
    `transition_prior` pseudo-counts per class. Within a class, each word and one shared entry for
    out-of-vocabulary (OOV) words get `emission_prior` pseudo-counts. `sent_words` caps the size of the
    broadcast vocabulary and does not affect results.
    """

    classes: int = 64
    order: int = 3
    clustered_words: int = 2000
    suffix_groups: int = 500
    sweeps: int = 6
    transition_prior: float = 8.0
    emission_prior: float = 0.5
    sent_words: int = 250_000

    def __post_init__(self):
        if self.classes < 2 or min(self.order, self.suffix_groups) < 1:
            raise ValueError(
                "there must be two classes or more, and a positive order and group count"
            )
        num_units = 1 + self.clustered_words + self.suffix_groups
        if max(num_units**2, self.classes**self.order) > MAX_TABLE_CELLS:
            raise ValueError(
                f"a table of counts would have more than {MAX_TABLE_CELLS} cells"
            )


@dataclass(frozen=True, eq=False)
class ClassModel:
    """A fitted class-based n-gram model.

    `vocabulary` has (word, count, word_class) for every training word. `transitions` has P(class |
    history) along its last axis. A word's emission probability is its count plus the emission prior,
    divided by its class's entry in `class_totals`. `tokens` and `types` are the total and distinct
    training token counts, including end-of-text. `texts` is the end-of-text count, one per training text.
    """

    settings: ClassModelSettings
    vocabulary: DataFrame
    units: ClusteringUnits
    class_of: np.ndarray
    transitions: np.ndarray
    class_totals: np.ndarray
    tokens: int
    types: int
    texts: int


def fit_class_model(
    docs: DataFrame, settings: ClassModelSettings = ClassModelSettings()
) -> ClassModel:
    """Fit a model on the full text of every document, counting words, bigrams and class n-grams in three passes.

    Null text is treated as empty, and duplicate rows are all counted. Empty input gives a uniform model.
    """
    texts = docs.select(text_or_empty())
    with ScratchFolder(docs.sparkSession, "word-counts") as scratch:
        word_counts = scratch.keep(count_words(texts))
        units = ClusteringUnits(
            _collect_top_words(word_counts, settings.clustered_words)[0],
            settings.suffix_groups,
        )
        bigrams = count_ngrams(texts, units, np.arange(len(units)), len(units), 2)
        class_ids = cluster_words_by_exchange(
            bigrams, settings.classes, settings.sweeps
        )

        @F.arrow_udf("long")
        def lookup_word_class(words: pa.Array) -> pa.Array:
            return pa.array(class_ids[units.of_words(Words(words))])

        vocabulary = materialize(
            word_counts.withColumn("word_class", lookup_word_class("word"))
        )

    ngrams = count_ngrams(texts, units, class_ids, settings.classes, settings.order)
    token_counts = ngrams.reshape(-1, settings.classes).sum(axis=0)
    type_counts = np.zeros(settings.classes, np.int64)
    for class_id, num_words in vocabulary.groupBy("word_class").count().collect():
        type_counts[class_id] = num_words
    return ClassModel(
        settings,
        vocabulary,
        units,
        class_ids,
        transitions=smooth_ngram_counts(
            ngrams, settings.transition_prior * settings.classes
        ),
        class_totals=np.append(
            1, (token_counts + settings.emission_prior * (type_counts + 1))[1:]
        ),
        tokens=int(token_counts.sum()),
        types=int(type_counts.sum() + (token_counts[0] > 0)),
        texts=int(token_counts[0]),
    )


def smooth_ngram_counts(ngrams: np.ndarray, strength: float) -> np.ndarray:
    """Return probabilities along the last axis, smoothed with `strength` pseudo-counts from the next lower order."""
    lower_order_probs = (
        smooth_ngram_counts(ngrams.sum(axis=0), strength)
        if ngrams.ndim > 1
        else 1 / len(ngrams)
    )
    return (ngrams + strength * lower_order_probs) / (
        ngrams.sum(axis=-1, keepdims=True) + strength
    )


def score_documents(docs: DataFrame, model: ClassModel) -> DataFrame:
    """Return `doc_id`, `n_tokens`, `n_known`, `base_score`, `score` and `perplexity` for each row.

    `score` is the model's log10 probability of the full text. `base_score` is a baseline from an add-one
    smoothed unigram model of the same corpus. `n_known` counts the tokens seen in training.

    Null or empty text is scored as a single end-of-text token. Scores depend only on the text, so duplicate
    rows score the same up to rounding. Null IDs are preserved, and empty input gives an empty result.
    """
    prior = model.settings.emission_prior
    partial_scores = materialize(
        _score_with_broadcast_vocabulary(docs, model).withColumn(
            "row", F.monotonically_increasing_id()
        )
    )
    # Words outside the broadcast vocabulary were scored as OOV, so join their counts to correct the scores.
    # A frequent OOV word cannot skew the join, because each batch lists a word only once.
    matched_words = partial_scores.select("row", F.inline("unsent")).join(
        model.vocabulary, "word"
    )
    corrections = (
        matched_words.select("row", "count", F.explode("texts").alias("text"))
        .groupBy((F.col("row") + F.col("text")).alias("row"))
        .agg(
            F.count("*").alias("more_known"),
            F.sum(F.log10(F.col("count") + 1)).alias("more_base"),
            F.sum(F.log10(F.col("count") / prior + 1)).alias("more_score"),
        )
    )
    score = F.col("score") + F.zeroifnull("more_score")
    return partial_scores.join(corrections, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_known") + F.zeroifnull("more_known")).alias("n_known"),
        (F.col("base_score") + F.zeroifnull("more_base")).alias("base_score"),
        score.alias("score"),
        F.pow(10, -score / F.col("n_tokens")).alias("perplexity"),
    )


def _collect_top_words(
    word_counts: DataFrame, limit: int
) -> tuple[pa.Array, np.ndarray]:
    """Collect the top `limit` words and their counts, skipping overlong words and breaking ties lexicographically."""
    candidates = word_counts.filter(
        F.octet_length("word") <= _MAX_BROADCAST_WORD_LENGTH
    ).select("word", "count")
    # Find a cutoff from the small count histogram to avoid sorting the long tail of rare words.
    min_count, running_total = 0, 0
    for min_count, num_words in sorted(
        candidates.groupBy(F.col("count").alias("times")).count().collect(),
        reverse=True,
    ):
        running_total += num_words
        if running_total >= limit:
            break
    top_words = (
        candidates.filter(F.col("count") >= min_count)
        .orderBy(F.desc("count"), "word")
        .limit(limit)
        .toArrow()
    )
    return top_words["word"].combine_chunks(), top_words["count"].to_numpy()


def _score_with_broadcast_vocabulary(docs: DataFrame, model: ClassModel) -> DataFrame:
    """Compute partial scores, treating every word outside the broadcast vocabulary as OOV.

    The first row of each batch lists those words in `unsent`, along with the row of each occurrence as
    an offset from that first row.
    """
    settings = model.settings
    units = model.units
    class_ids = model.class_of
    num_texts = model.texts
    top_words, top_counts = _collect_top_words(model.vocabulary, settings.sent_words)
    ngram_scores = np.log10(model.transitions / model.class_totals).ravel()
    base_log_normalizer = math.log10(model.tokens + model.types + 1)

    def score_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.append(top_counts, 0)
        word_scores = np.log10(counts + settings.emission_prior)
        base_word_scores = np.log10(counts + 1)
        for batch in slice_text_batches(batches, _SCORE_BATCH_BYTES):
            words = Words(batch["text"])
            row_indices = words.owners()
            ranks = lookup_indices(words.strings(), top_words)
            num_tokens = words.counts + 1
            ngram_ids = encode_ngrams(
                words,
                class_ids[units.of_words(words)],
                settings.classes,
                settings.order,
            )
            class_scores = np.add.reduceat(
                ngram_scores[ngram_ids], sizes_to_offsets(num_tokens)[:-1]
            )
            base_scores = np.bincount(
                row_indices, base_word_scores[ranks], len(batch)
            ) + math.log10(num_texts + 1)
            unmatched_words = _group_occurrences_by_word(
                words.strings().filter(ranks < 0), row_indices[ranks < 0]
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_tokens": num_tokens,
                    "n_known": np.bincount(
                        row_indices[ranks >= 0], minlength=len(batch)
                    )
                    + (num_texts > 0),
                    "base_score": base_scores - num_tokens * base_log_normalizer,
                    "score": class_scores
                    + np.bincount(row_indices, word_scores[ranks], len(batch)),
                    "unsent": to_list_array(
                        [0] + [len(unmatched_words)] * len(batch), unmatched_words
                    ),
                }
            )

    schema = (
        "doc_id long, n_tokens long, n_known long, base_score double, score double, "
        "unsent array<struct<word: string, texts: array<int>>>"
    )
    return docs.select(doc_id(), text_or_empty()).mapInArrow(score_partition, schema)


def _group_occurrences_by_word(
    words: pa.Array, row_indices: np.ndarray
) -> pa.StructArray:
    encoded = words.dictionary_encode()
    codes = encoded.indices.to_numpy()
    rows_by_word = to_list_array(
        sizes_to_offsets(np.bincount(codes)),
        row_indices[np.argsort(codes)].astype(np.int32),
    )
    return pa.StructArray.from_arrays(
        [encoded.dictionary, rows_by_word], ["word", "texts"]
    )
