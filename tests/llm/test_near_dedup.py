import itertools
import random

import numpy as np
import pyarrow as pa
import pytest

from clickloom.llm.dedup import links
from clickloom.llm.dedup.components import connected_components
from clickloom.llm.dedup.near import drop_near_duplicates, find_near_duplicates
from clickloom.llm.dedup.signatures import MinMaxHash, ShingleSets
from clickloom.runtime.scratch import ScratchFolder
from tests.llm import brute_force
from tests.llm.samples import (
    EDGE_CASE_DOCUMENTS,
    replace_random_words,
    to_sorted_tuples,
    prose,
    table,
)


def build_edge_case_corpus():
    """Build a corpus of near-threshold variants, chained revisions, overlapping texts and short texts."""
    variants = [
        replace_random_words(prose(150, "family"), 1 + i % 5, i) for i in range(150)
    ]
    revisions = itertools.accumulate(
        range(40),
        lambda text, step: replace_random_words(text, 2, step),
        initial=prose(120, "chain"),
    )
    overlapping = [f"{prose(100, 'passage')} {prose(5 + i, i)}" for i in range(60)]
    short_texts = [
        "a b",
        "A  b",
        "b a",
        "a",
        "",
        " ",
        None,
        "a b c d a b c d",
        "b c d a b c d a b",
    ]
    texts = [
        *variants,
        *variants[:20],
        *revisions,
        *overlapping,
        *short_texts,
        *(prose(80, i) for i in range(30)),
    ]
    random.Random(0).shuffle(texts)
    return dict(enumerate(texts))


def test_components_match_brute_force(spark, monkeypatch, many_tasks):
    monkeypatch.setattr(links, "BLOCK_SHINGLES", 8000)
    texts = build_edge_case_corpus()
    result_df = find_near_duplicates(
        table(spark, list(texts.items())), MinMaxHash(shingle_words=4)
    ).drop("document")
    assert to_sorted_tuples(result_df.collect()) == to_sorted_tuples(
        brute_force.near_copies(texts, 4)
    )


def test_candidates_sharing_only_boilerplate_are_pruned_before_tiling(
    spark, monkeypatch
):
    texts = {
        doc_id: f"{prose(150, 'boilerplate')} {prose(45, doc_id)}"
        for doc_id in range(300)
    }
    texts |= {
        1000 + doc_id: replace_random_words(texts[doc_id], 2, doc_id)
        for doc_id in range(10)
    }
    max_group_sizes = []
    original_block_counts = links._block_counts

    def spy_block_counts(candidates):
        max_group_sizes.append(
            max(
                (count for _, count in candidates.groupBy("group").count().collect()),
                default=0,
            )
        )
        return original_block_counts(candidates)

    monkeypatch.setattr(links, "BLOCK_TEXTS", 8)
    monkeypatch.setattr(links, "_block_counts", spy_block_counts)
    result_df = find_near_duplicates(table(spark, list(texts.items()))).drop("document")
    assert to_sorted_tuples(result_df.collect()) == to_sorted_tuples(
        brute_force.near_copies(texts, 5)
    )
    assert max_group_sizes[-2] > 100 and max_group_sizes[-1] < 40


def test_similarity_threshold_is_inclusive():
    texts = [" ".join(f"w{word}" for word in range(count)) for count in (100, 80, 79)]
    for other, expected in ((texts[1], [(1, 0)]), (texts[2], [])):
        shingles = ShingleSets(pa.array([texts[0], other]), 1)
        assert (
            list(
                links.find_spanning_edges(
                    shingles, np.arange(2), np.array([True, False]), 0.8
                )
            )
            == expected
        )


def test_tile_of_mutual_duplicates_yields_spanning_tree():
    shingles = ShingleSets(
        pa.array([replace_random_words(prose(400, 0), 1, seed) for seed in range(200)]),
        5,
    )
    assert (
        len(
            list(
                links.find_spanning_edges(
                    shingles, np.arange(200), np.ones(200, bool), 0.8
                )
            )
        )
        == 199
    )


def test_min_and_max_hashes_both_estimate_jaccard_similarity():
    pairs = [
        " ".join(f"w{pair}-{word}" for word in range(start, start + 80))
        for pair in range(300)
        for start in (0, 20)
    ]
    signatures = MinMaxHash().signatures(ShingleSets(pa.array(pairs), 1))
    matches = signatures[0::2] == signatures[1::2]
    assert [half.mean() for half in np.hsplit(matches, 2)] == pytest.approx(
        [0.6, 0.6], abs=0.01
    )
    assert matches.reshape(-1, 6).all(axis=1).mean() == pytest.approx(0.6**6, rel=0.15)
    assert MinMaxHash().miss_probability(0.8) < 1e-5


def test_long_path_and_large_star_each_form_one_component(spark):
    path = [(node, node + 1) for node in range(300)]
    star = [(5000, node) for node in range(1000, 3000)]
    with ScratchFolder(spark) as scratch:
        components_df = connected_components(
            table(spark, [*path, *star, (-1, -2)], "node long, other long"), scratch
        )
        members = components_df.toPandas().groupby("component").node.apply(sorted)
    assert sorted(members) == [[-2, -1], list(range(301)), [*range(1000, 3000), 5000]]


def test_preserves_columns_and_drops_only_duplicates(odd_docs):
    deduplicated_df = drop_near_duplicates(odd_docs)
    assert deduplicated_df.columns == odd_docs.columns
    assert to_sorted_tuples(
        row[:2] for row in deduplicated_df.collect()
    ) == to_sorted_tuples(set(EDGE_CASE_DOCUMENTS))


def test_empty_input_returns_no_rows(no_docs):
    assert find_near_duplicates(no_docs).collect() == []
