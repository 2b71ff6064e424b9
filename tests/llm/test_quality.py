import random

import numpy as np
import pyarrow as pa
import pytest

from clickloom.llm.quality import classifier
from clickloom.llm.quality.classifier import (
    QualitySettings,
    fit_quality,
    grade_documents,
    select_by_quality,
)
from clickloom.llm.quality.features import SparseRows, extract_hashed_features
from clickloom.llm.quality.ordinal import fit_cumulative_link, penalised_loss
from tests.llm.samples import (
    LONG_TEXT,
    EDGE_CASE_DOCUMENTS,
    to_sorted_tuples,
    prose,
    table,
)

RATINGS_SCHEMA = "doc_id long, grade int"
SETTINGS = QualitySettings(bits=14)


def generate_degraded_text(doc_id):
    """Generate noisy text: the lower its grade (`doc_id % 4`), the more words are rewritten as `WORD$$`."""
    rng = random.Random(doc_id)
    noise_rate = (0.9, 0.5, 0.2, 0.0)[doc_id % 4]
    return " ".join(
        f"{word.upper()}$$" if rng.random() < noise_rate else word
        for word in prose(200, doc_id).split()
    )


@pytest.fixture(scope="module")
def docs(spark):
    return table(
        spark, [(doc_id, generate_degraded_text(doc_id)) for doc_id in range(400)]
    )


@pytest.fixture(scope="module")
def ratings(spark):
    return table(spark, [(doc_id, doc_id % 4) for doc_id in range(300)], RATINGS_SCHEMA)


@pytest.fixture(scope="module")
def model(docs, ratings):
    return fit_quality(docs, ratings, 4, SETTINGS)


@pytest.fixture(scope="module")
def drawn():
    """Two-feature rows and grades sampled from an ordinal model (weights 2, -1; thresholds -1, 0.5, 2)."""
    rng = np.random.default_rng(0)
    features = rng.normal(size=(6000, 2))
    grades = np.searchsorted([-1, 0.5, 2], features @ [2, -1] + rng.logistic(size=6000))
    return (
        SparseRows(np.arange(6001) * 2, np.tile([0, 1], 6000), features.ravel()),
        grades,
    )


def test_gradient_matches_finite_differences(drawn):
    loss = penalised_loss(*drawn, 4, 2, l2=3.0)
    params = np.array([0.3, -0.2, -0.5, 0.1, 0.4])
    numerical_gradient = [
        (loss(params + step)[0] - loss(params - step)[0]) / 2e-5
        for step in np.eye(5) * 1e-5
    ]
    assert loss(params)[1] == pytest.approx(numerical_gradient, rel=1e-5)


def test_fit_recovers_weights_and_thresholds(drawn):
    weights, thresholds = fit_cumulative_link(*drawn, 4, 2, l2=0.01, iterations=50)
    assert [*weights, *thresholds] == pytest.approx([2, -1, -1, 0.5, 2], abs=0.12)


def test_predicts_grades_of_held_out_documents(docs, model):
    assert (np.diff(model.thresholds) > 0).all()
    predictions = grade_documents(
        docs.where("doc_id >= 300"), model, min_grade=2
    ).toPandas()
    assert (predictions.expected_grade.round() == predictions.doc_id % 4).mean() >= 0.9
    assert (predictions.kept == (predictions.doc_id % 4 >= 2)).mean() >= 0.95


def test_features_cover_full_text_and_ignore_adjacent_rows():
    texts = ["a b a", LONG_TEXT + " $$$", None, "a b a", LONG_TEXT + " ba"]
    scores = extract_hashed_features(pa.array(texts), 14)[0].times(
        np.random.default_rng(0).normal(size=1 << 14)
    )
    assert scores[0] == scores[3] and scores[1] != scores[4]


def test_fit_respects_max_rows_and_max_features(docs, ratings, monkeypatch):
    monkeypatch.setattr(
        classifier,
        "fit_cumulative_link",
        lambda rows, grades, *_: (rows.values, grades),
    )
    assert (
        len(fit_quality(docs, ratings, 4, QualitySettings(max_rows=20)).thresholds)
        == 20
    )
    assert (
        2500
        < len(fit_quality(docs, ratings, 4, QualitySettings(max_features=3000)).weights)
        <= 3000
    )


def test_preserves_columns_and_drops_blank_documents(odd_docs, no_docs, model):
    selected_df = select_by_quality(odd_docs, model, min_probability=1e-30)
    assert selected_df.columns == odd_docs.columns
    expected = [row for row in EDGE_CASE_DOCUMENTS if (row[1] or "").strip()]
    assert to_sorted_tuples(
        row[:2] for row in selected_df.collect()
    ) == to_sorted_tuples(expected)
    assert grade_documents(odd_docs.where("doc_id = 1"), model).collect() == [
        (1, 0.0, 0.0, False)
    ]
    assert grade_documents(no_docs, model).collect() == []


def test_empty_ratings_yield_uniform_model_and_out_of_range_grades_raise(
    spark, docs, ratings
):
    uniform_model = fit_quality(docs, table(spark, [], RATINGS_SCHEMA), 3, SETTINGS)
    assert grade_documents(docs, uniform_model).first()[1:] == pytest.approx(
        (1, 2 / 3, True), abs=0.01
    )
    with pytest.raises(ValueError, match="grades must lie"):
        fit_quality(docs, ratings, 3, SETTINGS)
