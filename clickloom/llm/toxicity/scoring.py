"""Convert matched clauses into a toxicity probability for each document."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickloom.llm.common.documents import (
    doc_id,
    sample_labelled_documents,
    text_or_empty,
)
from clickloom.llm.toxicity.clauses import match_clauses
from clickloom.llm.toxicity.learning import learn_insults, deduplicate_by_min_shingle
from clickloom.llm.toxicity.lexicon import ENGLISH_WORD_CLASSES, Lexicon
from clickloom.runtime.scratch import ScratchFolder

# Without labels, one targeted insult makes a short text toxic, but a quoted or negated one does not.
DEFAULT_CALIBRATION = (-3.5, 7.0, -0.5)
_PRIOR_STRENGTH = 0.05
_TYPICAL_TOKEN_COUNT = 100


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon and a logistic model of toxicity over log evidence and log document length.

    `calibration` holds the intercept and the two coefficients. The default model needs no labels.
    """

    lexicon: Lexicon = field(default_factory=Lexicon)
    calibration: tuple[float, float, float] = DEFAULT_CALIBRATION


def fit_toxicity(
    docs_df: DataFrame,
    labels_df: DataFrame,
    max_rows: int = 30_000,
    classes: Mapping[int, str] = ENGLISH_WORD_CLASSES,
) -> ToxicityModel:
    """Learn additional insults and fit the calibration from `labels_df` (doc_id, toxic), where toxic is 0 or 1.

    Samples at most `max_rows` labelled documents by a hash of the id. Null labels and ids are ignored,
    and documents with conflicting labels are treated as clean. Returns the default model if there are
    no labels.
    """
    with ScratchFolder(docs_df.sparkSession, "toxicity") as scratch:
        examples_df = scratch.keep(
            deduplicate_by_min_shingle(
                sample_labelled_documents(docs_df, labels_df, "toxic", max_rows)
            )
        )
        lexicon = Lexicon(learn_insults(examples_df), classes)
        matched_df = match_clauses(
            examples_df.withColumn("key", F.col("label").cast("long")), lexicon
        )
        table = (
            matched_df.select("key", *_calibration_features())
            .toDF("toxic", "one", "evidence", "length")
            .toArrow()
        )
    table = table.sort_by([(name, "ascending") for name in table.column_names])
    labels, *features = (column.to_numpy() for column in table.columns)
    return ToxicityModel(lexicon, _calibrate(np.column_stack(features), labels == 1))


def score_toxicity(docs_df: DataFrame, model: ToxicityModel | None = None) -> DataFrame:
    """Return `doc_id`, a `score` from 0 to 1, its `evidence` and the matched `clauses` for every row.

    The score depends only on the full text, so duplicate rows get the same score. Null ids are preserved.
    Null or empty text has no evidence and scores near 0. Empty input produces empty output.
    """
    model = model or ToxicityModel()
    matched_df = match_clauses(
        docs_df.select(doc_id().alias("key"), text_or_empty()), model.lexicon
    )
    log_odds = sum(
        coefficient * feature
        for coefficient, feature in zip(model.calibration, _calibration_features())
    )
    score = 1 / (1 + F.exp(-log_odds))
    return matched_df.select(
        F.col("key").alias("doc_id"), score.alias("score"), "evidence", "clauses"
    )


def _calibration_features() -> list[Column]:
    return [
        F.lit(1.0),
        F.log1p("evidence"),
        F.log1p(F.col("n_tokens") / _TYPICAL_TOKEN_COUNT),
    ]


def _calibrate(
    features: np.ndarray, is_toxic: np.ndarray
) -> tuple[float, float, float]:
    """Fit a logistic regression with damped Newton steps, regularized toward the default calibration."""
    prior = np.array(DEFAULT_CALIBRATION)
    coefficients = prior.copy()
    for _ in range(100):
        probabilities = np.exp(-np.logaddexp(0, -features @ coefficients))
        gradient = features.T @ (probabilities - is_toxic) + _PRIOR_STRENGTH * (
            coefficients - prior
        )
        hessian = (
            features.T * probabilities * (1 - probabilities)
        ) @ features + _PRIOR_STRENGTH * np.eye(len(prior))
        step = np.linalg.solve(hessian, gradient)
        coefficients -= step / max(1.0, np.abs(step).max())
    return tuple(coefficients.tolist())
