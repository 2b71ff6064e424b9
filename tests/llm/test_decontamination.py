import random

import pytest

from clickloom.llm.search.decontamination import (
    ContaminationRule,
    find_contamination_in_index,
    drop_contaminated,
    find_contamination,
)
from clickloom.llm.search.index import write_index
from clickloom.llm.search.phrases import find_phrases
from clickloom.llm.tables import TABLE_SCHEMAS
from tests.llm import brute_force
from tests.llm.samples import (
    LONG_TEXT,
    EDGE_CASE_DOCUMENTS,
    to_sorted_tuples,
    prose,
    table,
)


def generate_repetitive_text(rng, max_words):
    """Generate text from a tiny vocabulary so that phrases repeat, overlap and reach document boundaries."""
    return "".join(
        rng.choice("abCé") + rng.choice(" -\n")
        for _ in range(rng.randint(0, max_words))
    )


RNG = random.Random(3)
DOCUMENTS = [(doc_id, generate_repetitive_text(RNG, 40)) for doc_id in range(150)]
BENCHMARK_ITEMS = [
    (i % 11, "a " + generate_repetitive_text(RNG, 8) + "b c") for i in range(14)
]
BENCHMARK_ITEMS += [(20, None), (21, "?!"), (22, "a b unheard"), (None, "é é é a")]


@pytest.fixture(scope="module")
def index(spark, tmp_path_factory):
    return write_index(
        table(spark, DOCUMENTS), str(tmp_path_factory.mktemp("index") / "new"), 600
    )


def test_index_stores_every_word_position(index):
    for segment in index.collect():
        entries = sorted(
            (pos, term)
            for term, postings in zip(segment.terms, segment.postings)
            for pos in postings
        )
        texts = (dict(DOCUMENTS)[doc.doc_id] for doc in segment.documents)
        assert entries == list(
            enumerate(
                word.decode()
                for text in texts
                for word in brute_force.alphanumeric_tokens(text)
            )
        )


@pytest.mark.parametrize("slop", [0, 2])
def test_hits_match_brute_force(spark, index, slop):
    rule = ContaminationRule(window_words=5, slop=slop)
    result_df = find_contamination_in_index(
        index, table(spark, BENCHMARK_ITEMS, TABLE_SCHEMAS["benchmark"]), rule
    )
    expected = [
        (doc_id, *brute_force.overlap(text, BENCHMARK_ITEMS, 5, slop))
        for doc_id, text in DOCUMENTS
    ]
    assert (
        sorted(
            map(
                tuple,
                result_df.select("doc_id", "n_words", "n_hit", "item_ids").collect(),
            )
        )
        == expected
    )
    assert 20 < sum(hits > 0 for _, _, hits, _ in expected) < 150


def test_blockwise_benchmark_search_matches_single_block_search(spark, index):
    benchmark_df = table(spark, BENCHMARK_ITEMS[:11], TABLE_SCHEMAS["benchmark"])
    blockwise_matches = find_phrases(index, benchmark_df, 5, block_bytes=150).collect()
    assert sorted(blockwise_matches) == sorted(
        find_phrases(index, benchmark_df, 5).collect()
    )


def test_contamination_requires_five_percent_overlap_and_13_gram_match(spark):
    phrase = " ".join(f"q{i}" for i in range(13))
    rows = [
        (1, f"{prose(247, 1)} {phrase}"),
        (2, f"{prose(248, 1)} {phrase}"),
        (3, phrase[3:]),
        (4, f"{LONG_TEXT} {phrase}"),
    ]
    result = find_contamination(
        table(spark, rows),
        table(spark, [(7, f"{phrase} more")], TABLE_SCHEMAS["benchmark"]),
    )
    result = result.orderBy("doc_id").collect()
    assert [(row.n_hit, row.contaminated) for row in result] == [
        (13, True),
        (13, False),
        (0, False),
        (13, False),
    ]
    assert result[3].matches == [(200_000, 200_013, "7")]


def test_preserves_columns_and_drops_only_contaminated_rows(spark, odd_docs):
    leaked_row = (6, prose(40, "second of an id"))
    clean_df = drop_contaminated(
        odd_docs, table(spark, [leaked_row, leaked_row], TABLE_SCHEMAS["benchmark"])
    )
    assert clean_df.columns == odd_docs.columns
    expected = [row for row in EDGE_CASE_DOCUMENTS if row != leaked_row]
    assert to_sorted_tuples(row[:2] for row in clean_df.collect()) == to_sorted_tuples(
        expected
    )


def test_empty_tables_and_null_text_return_no_hits(spark, no_docs):
    assert (
        find_contamination(
            no_docs, table(spark, BENCHMARK_ITEMS, TABLE_SCHEMAS["benchmark"])
        ).collect()
        == []
    )
    result_df = find_contamination(
        table(spark, [(1, None)]), table(spark, [], TABLE_SCHEMAS["benchmark"])
    )
    assert result_df.drop("document").collect() == [(1, 0, 0, False, [], [])]
