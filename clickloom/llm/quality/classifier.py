"""Train a quality classifier on rated documents and use it to grade or filter a corpus."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickloom.llm.common.batches import (
    to_list_array,
    sizes_to_offsets,
    text_ranges,
    slice_text_batches,
)
from clickloom.llm.common.documents import (
    doc_id,
    sample_labelled_documents,
    text_or_empty,
)
from clickloom.llm.quality.features import SparseRows, extract_hashed_features
from clickloom.llm.quality.ordinal import fit_cumulative_link, tail_probabilities
from clickloom.runtime.scratch import ScratchFolder


@dataclass(frozen=True)
class QualitySettings:
    """Training settings for the quality model.

    Training uses a bounded sample of the rated documents, selected by a hash of the id:
    at most `max_rows` documents and `max_features` non-zero features in total.
    """

    bits: int = 18
    l2: float = 0.5
    iterations: int = 80
    max_rows: int = 10_000
    max_features: int = 4_000_000


@dataclass(frozen=True, eq=False)
class QualityModel:
    """An ordinal regression model: hashed feature weights shared by all grades, and grade thresholds."""

    weights: np.ndarray
    thresholds: np.ndarray

    def tails(self, text: Column) -> Column:
        """Return an array of P(grade >= k) for k >= 1. Text with no words has grade 0 with probability 1."""

        @F.arrow_udf("array<double>")
        def quality_tails(texts: pa.Array) -> pa.Array:
            tail_probs = np.zeros((len(texts), len(self.thresholds)))
            for start, stop in text_ranges(texts):
                features, word_counts = extract_hashed_features(
                    texts[start:stop], len(self.weights).bit_length() - 1
                )
                scores = np.where(
                    word_counts > 0, features.times(self.weights), -np.inf
                )
                tail_probs[start:stop] = tail_probabilities(scores, self.thresholds)
            return to_list_array(
                np.arange(len(texts) + 1) * len(self.thresholds), tail_probs.ravel()
            )

        return quality_tails(text)


def fit_quality(
    docs: DataFrame,
    ratings: DataFrame,
    levels: int,
    settings: QualitySettings = QualitySettings(),
) -> QualityModel:
    """Fit a model to `ratings` (doc_id, grade), with grades from 0 to `levels - 1`.

    Ratings with a null id, a null grade or no matching document are ignored. If a document has multiple
    ratings, the lowest is used. With no ratings, the model predicts all grades as equally likely.
    """
    if levels < 2:
        raise ValueError("there must be at least two grades")

    def featurize_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            matrix, _ = extract_hashed_features(batch["text"], settings.bits)
            arrays = {
                name: to_list_array(matrix.offsets, getattr(matrix, name))
                for name in ("columns", "values")
            }
            yield pa.record_batch(
                {"draw": batch["draw"], "grade": batch["label"], **arrays}
            )

    sample = sample_labelled_documents(docs, ratings, "grade", settings.max_rows)
    examples = sample.mapInArrow(
        featurize_partition,
        "draw long, grade int, columns array<int>, values array<float>",
    )
    with ScratchFolder(docs.sparkSession, "quality") as scratch:
        features, grades = _collect_within_feature_limit(
            scratch.keep(examples), settings.max_features
        )
    if ((grades < 0) | (grades >= levels)).any():
        raise ValueError(f"grades must lie between 0 and {levels - 1}")
    params = fit_cumulative_link(
        features, grades, levels, 1 << settings.bits, settings.l2, settings.iterations
    )
    return QualityModel(*params)


def grade_documents(
    docs: DataFrame,
    model: QualityModel,
    min_grade: int = 1,
    min_probability: float = 0.5,
) -> DataFrame:
    """Return `doc_id`, `expected_grade`, `tail_probability` and `kept` for each input row.

    `tail_probability` is P(grade >= `min_grade`), and `kept` is true if it is at least
    `min_probability`. Null, empty or blank text has grade 0. Grades depend only on the text,
    so duplicate rows get the same result. Null ids are preserved.
    """
    scored_docs = docs.select(doc_id(), model.tails(text_or_empty()).alias("tails"))
    tail_prob = _tail_probability(F.col("tails"), model, min_grade)
    return scored_docs.select(
        "doc_id",
        sum(F.col("tails")[level] for level in range(len(model.thresholds))).alias(
            "expected_grade"
        ),
        tail_prob.alias("tail_probability"),
        (tail_prob >= min_probability).alias("kept"),
    )


def select_by_quality(
    docs: DataFrame,
    model: QualityModel,
    min_grade: int = 1,
    min_probability: float = 0.5,
) -> DataFrame:
    """Filter to the rows `grade_documents` marks as `kept`, preserving all columns and avoiding a shuffle."""
    return docs.filter(
        _tail_probability(model.tails(text_or_empty()), model, min_grade)
        >= min_probability
    )


def _tail_probability(tail_probs: Column, model: QualityModel, grade: int) -> Column:
    if not 1 <= grade <= len(model.thresholds):
        raise ValueError(f"min_grade must lie between 1 and {len(model.thresholds)}")
    return tail_probs[grade - 1]


def _collect_within_feature_limit(
    examples: DataFrame, max_features: int
) -> tuple[SparseRows, np.ndarray]:
    """Collect features and grades in `draw` order, up to a total of `max_features` non-zero features."""
    sizes = (
        examples.select("draw", F.size("columns").alias("size"))
        .toArrow()
        .sort_by("draw")
    )
    draws_over_limit = sizes["draw"].to_numpy()[
        np.cumsum(sizes["size"].to_numpy()) > max_features
    ]
    if len(draws_over_limit):
        examples = examples.filter(F.col("draw") < int(draws_over_limit[0]))
    table = examples.toArrow().sort_by("draw")
    columns = table["columns"].combine_chunks()
    values = table["values"].combine_chunks()
    offsets = sizes_to_offsets(columns.value_lengths().to_numpy())
    features = SparseRows(
        offsets,
        columns.flatten().to_numpy().astype(np.intp),
        values.flatten().to_numpy(),
    )
    return features, table["grade"].to_numpy()
