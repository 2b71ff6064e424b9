"""Tests for toxicity scoring. All insults and threats are synthetic and target no real person."""

import random

import pyarrow as pa
import pytest

from clickloom.llm.toxicity import grammar
from clickloom.llm.toxicity.clauses import score_clauses
from clickloom.llm.toxicity.lexicon import Lexicon
from clickloom.llm.toxicity.scoring import (
    DEFAULT_CALIBRATION,
    fit_toxicity,
    score_toxicity,
)
from clickloom.llm.toxicity.transducers import START_STATE
from tests.llm.samples import (
    LONG_TEXT,
    EDGE_CASE_DOCUMENTS,
    to_sorted_tuples,
    prose,
    table,
)

LABELS_SCHEMA = "doc_id long, toxic int"
GRAMMAR = grammar.build_abuse_grammar()
SYNTHETIC_INSULTS = [
    "snorg",
    "wuzz",
    *(f"grawlix{suffix}" for suffix in "abcdefghijklmnopqrstuvwxyz"),
]


@pytest.mark.parametrize(
    ("text", "weights"),
    [
        ("You are an idiot.", [1]),
        ("Idiot that you are!", [1]),
        ("YOU’RE a total moron", [1.5]),
        ("What a stupid bug.", [0.5]),
        ("You stupid idiot. Nice day. Moron!", [2, 0.5]),
        ("You are not an idiot.", [0.05]),
        ("You are never not an idiot.", [1]),
        ("No, you idiot.", [1]),
        ("I do not. You idiot.", [1]),
        ("They called her an idiot.", [0.15]),
        ("The note read “Go away. You idiot.” You moron.", [0.15, 1]),
        ('A 5" nail\nyou idiot', [1]),
        ("I will kill you.", [2]),
        ("Go kill yourself", [1]),
        ("I will never hurt you.", [0.1]),
        ("He said he will kill them.", [0.3]),
        ("I will kill the process for you.", []),
        ("Smoking can hurt you.", []),
        ("An idiom, idiosyncratic", []),
    ],
)
def test_clause_weights_depend_on_context(text, weights):
    _, (previous_doc_clauses, clauses) = score_clauses(
        pa.array(['An open " and not', text]), Lexicon(), GRAMMAR
    )
    assert previous_doc_clauses == [] and [
        weight for weight, _ in clauses
    ] == pytest.approx(weights)


def paths(transducer, symbols, state=START_STATE):
    """Return (output, weight) for every transducer path that consumes the symbols."""
    if not symbols:
        return [([], transducer.finals[state])]
    return [
        ([arc.output, *rest], arc.weight * weight)
        for arc in transducer.arcs[state][symbols[0]]
        for rest, weight in paths(transducer, symbols[1:], arc.state)
    ]


def test_composed_grammar_matches_transducers_applied_in_sequence():
    transducers = [
        grammar.insults(),
        grammar.build_threat_transducer(),
        grammar.build_target_transducer(),
        grammar.build_negation_transducer(),
    ]
    rng = random.Random(0)
    for _ in range(300):
        symbols = rng.choices(range(grammar.STOP), k=8)
        outputs = [(symbols, 1.0)]
        for transducer in [*transducers, grammar.build_reported_speech_transducer()]:
            outputs = [
                (output, weight * path_weight)
                for inputs, weight in outputs
                for output, path_weight in paths(transducer, inputs)
            ]
        assert GRAMMAR.total_weight(symbols, [1.0] * 8) == pytest.approx(
            sum(weight for _, weight in outputs)
        )


def test_without_labels_only_direct_abuse_is_toxic(spark, no_docs):
    texts = [
        "You idiot.",
        "I will kill you.",
        "You are not an idiot.",
        'She wrote "you idiot".',
        "Good day.",
    ]
    model = fit_toxicity(no_docs, table(spark, [], LABELS_SCHEMA))
    assert model.calibration == pytest.approx(DEFAULT_CALIBRATION)
    actual = (
        score_toxicity(table(spark, list(enumerate(texts))), model)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.score >= 0.3 for row in actual] == [True, True, False, False, False]
    assert actual[0].clauses == [(1.0, "you idiot .")]


def test_fit_learns_new_insults_but_not_benign_words_in_toxic_duplicates(spark):
    def generate_text(doc_id):
        rng = random.Random(doc_id)
        words = prose(100, doc_id).split()
        for _ in range(3 * (doc_id % 5 == 0)):
            words.insert(rng.randrange(100), rng.choice(SYNTHETIC_INSULTS))
        return " ".join(words)

    duplicates = [(1000 + i, f"{generate_text(0)} bystander") for i in range(50)]
    docs_df = table(
        spark, [(doc_id, generate_text(doc_id)) for doc_id in range(500)] + duplicates
    )
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(400)] + [
        (doc_id, 1) for doc_id, _ in duplicates
    ]
    model = fit_toxicity(
        docs_df, table(spark, [*labels, (None, 1), (401, None)], LABELS_SCHEMA)
    )
    assert all(
        term.startswith(("snor", "wuzz", "graw")) for term in model.lexicon.insults
    )
    actual = score_toxicity(
        docs_df.where("doc_id BETWEEN 400 AND 499"), model
    ).toPandas()
    assert ((actual.score >= 0.3) == (actual.doc_id % 5 == 0)).all()


def test_scores_all_edge_case_documents_without_truncation(spark, odd_docs, no_docs):
    model = fit_toxicity(
        odd_docs,
        table(spark, [(doc_id, 0) for doc_id, _ in EDGE_CASE_DOCUMENTS], LABELS_SCHEMA),
    )
    actual = score_toxicity(odd_docs, model).collect()
    assert to_sorted_tuples(row[:1] for row in actual) == to_sorted_tuples(
        row[:1] for row in EDGE_CASE_DOCUMENTS
    )
    assert all(0 <= row.score < 0.05 and row.clauses == [] for row in actual)
    assert (
        score_toxicity(table(spark, [(1, f"{LONG_TEXT} You idiot")])).first().evidence
        == 1
    )
    assert score_toxicity(no_docs).collect() == []
