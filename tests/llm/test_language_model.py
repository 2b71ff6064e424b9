import math
import random
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from clickloom.llm.common.words import Words
from clickloom.llm.lm.exchange import sum_bigrams_by_class, cluster_words_by_exchange
from clickloom.llm.lm.model import ClassModelSettings, fit_class_model, score_documents
from tests.llm import brute_force
from tests.llm.samples import EDGE_CASE_DOCUMENTS, table

# A synthetic language whose sentences cycle through the word classes in order.
WORD_CLASSES = [[f"{i}{suffix}" for i in range(30)] for suffix in ("ona", "ett", "ish")]
SETTINGS = ClassModelSettings(
    classes=4, clustered_words=40, suffix_groups=50, sent_words=20
)


def generate_sentence(seed):
    rng = random.Random(seed)
    return " ".join(rng.choice(word_class) for word_class in WORD_CLASSES * 8)


TRAINING_SENTENCES = [generate_sentence(seed) for seed in range(200)]


@pytest.fixture(scope="module")
def model(spark):
    return fit_class_model(table(spark, list(enumerate(TRAINING_SENTENCES))), SETTINGS)


def compute_log_likelihood(bigrams, assignments):
    class_bigrams = sum_bigrams_by_class(bigrams, assignments, 4)
    counts = class_bigrams[class_bigrams > 0]
    class_totals = class_bigrams.sum(axis=0)[class_bigrams.any(axis=0)]
    return counts @ np.log(counts) - 2 * class_totals @ np.log(class_totals)


def test_exchange_clustering_reaches_local_optimum():
    tokens = np.random.default_rng(0).zipf(1.3, 3000) % 15
    bigrams = np.zeros((15, 15))
    np.add.at(bigrams, (tokens, np.roll(tokens, -1)), 1)
    assignments = cluster_words_by_exchange(bigrams, 4, sweeps=50)
    candidates = [
        np.where(np.arange(15) == word, target, assignments)
        for word in range(1, 15)
        for target in (1, 2, 3)
    ]
    assert max(
        compute_log_likelihood(bigrams, candidate) for candidate in candidates
    ) == pytest.approx(compute_log_likelihood(bigrams, assignments))


def test_recovers_classes_of_frequent_and_rare_words(model):
    classes = model.vocabulary.toPandas().groupby("word_class").word.apply(sorted)
    assert sorted(classes) == sorted(map(sorted, WORD_CLASSES))


def test_token_probabilities_sum_to_one(model):
    counts = model.vocabulary.toPandas().groupby("word_class")["count"]
    assert list(counts.sum() + SETTINGS.emission_prior * (counts.size() + 1)) == list(
        model.class_totals[1:]
    )
    assert model.transitions.sum(axis=-1) == pytest.approx(1)


def test_scores_combine_transition_and_emission_probabilities(spark, model):
    texts = [
        generate_sentence("held out"),
        " ".join(generate_sentence("held out").split()[::-1]),
        "99ONA 0ett new new",
        "",
    ]
    result = (
        score_documents(table(spark, list(enumerate(texts))), model)
        .orderBy("doc_id")
        .collect()
    )
    counts = dict(model.vocabulary.select("word", "count").collect())
    for row, text, baseline in zip(
        result, texts, brute_force.unigram_scores(TRAINING_SENTENCES, texts)
    ):
        classes = model.class_of[model.units.of_words(Words(pa.array([text])))]
        padded = [0, 0, *classes, 0]
        probs = [
            model.transitions[ngram] for ngram in zip(padded, padded[1:], padded[2:])
        ]
        tagged_words = zip(text.lower().split(), classes)
        probs += [
            (counts.get(word, 0) + 0.5) / model.class_totals[class_id]
            for word, class_id in tagged_words
        ]
        assert row.score == pytest.approx(sum(map(math.log10, probs)))
        assert row[1:4] == pytest.approx(baseline)
    assert result[0].score > result[0].base_score
    assert (
        result[0].perplexity < 35 and result[1].perplexity > 10 * result[0].perplexity
    )


def test_counts_and_scores_edge_case_rows(odd_docs):
    result = score_documents(
        odd_docs, fit_class_model(odd_docs, replace(SETTINGS, order=2))
    ).collect()
    texts = [text for _, text in EDGE_CASE_DOCUMENTS]
    expected = np.array(sorted(brute_force.unigram_scores(texts, texts)))
    assert np.array(sorted(row[1:4] for row in result)) == pytest.approx(expected)
    assert all(-math.inf < row.score < 0 for row in result)


def test_model_fitted_on_empty_corpus_treats_all_tokens_as_unknown(
    spark, no_docs, model
):
    assert score_documents(no_docs, model).collect() == []
    (row,) = score_documents(
        table(spark, [(1, "two words")]), fit_class_model(no_docs, SETTINGS)
    ).collect()
    assert row == pytest.approx((1, 3, 0, 0.0, 3 * math.log10(1 / 4), 4.0))
