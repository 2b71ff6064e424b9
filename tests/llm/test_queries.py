"""Tests for the built-in LLM data queries on the sample tables."""

import html
import re
import zlib
from hashlib import sha256

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from clickloom.llm import queries
from tests.llm import brute_force
from tests.sql_check import assert_same_rows


def read_parquet_rows(data_dir, name, *columns):
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{name}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


@pytest.fixture(scope="module")
def texts(small_dir):
    return dict(sorted(read_parquet_rows(small_dir, "documents", "doc_id", "text")))


def get_holdout_labels_and_predictions(result_df, data_dir, label_col, prediction_col):
    labels = dict(read_parquet_rows(data_dir, "labels", "doc_id", label_col))
    rows = result_df.collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    return np.array(
        [
            (labels[row.doc_id], row[prediction_col])
            for row in rows
            if row.held_out and row.doc_id in labels
        ]
    ).T


def test_exact_duplicates_match_reference_sql(spark, medium_dir):
    connection = duckdb.connect()
    connection.register("documents", pq.read_table(f"{medium_dir}/documents.parquet"))
    expected = pa.table(connection.sql(queries.EXACT_DUPLICATES_SQL))
    assert_same_rows(queries.exact_copies(spark, medium_dir).toArrow(), expected)


def test_near_duplicates_match_brute_force(spark, small_dir, texts):
    assert sorted(queries.near_copies(spark, small_dir).collect()) == sorted(
        brute_force.near_copies(texts, 4)
    )


def test_detects_toxic_holdout_documents(spark, medium_dir):
    labels, predictions = get_holdout_labels_and_predictions(
        queries.toxicity_scores(spark, medium_dir), medium_dir, "toxic", "predicted"
    )
    assert (
        predictions[labels == 1].mean() >= 0.75
        and predictions[labels == 0].mean() <= 0.03
    )


def test_rejects_low_quality_holdout_documents(spark, medium_dir):
    labels, predictions = get_holdout_labels_and_predictions(
        queries.quality_grades(spark, medium_dir), medium_dir, "quality", "kept"
    )
    assert (
        predictions[labels == 1].mean() >= 0.98
        and predictions[labels == 0].mean() <= 0.15
    )


def test_page_texts_match_article_elements(spark, medium_dir):
    def extract_article(page):
        article_html = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", article_html)).split())

    pages = sorted(read_parquet_rows(medium_dir, "pages", "page_id", "url", "html"))
    actual = sorted(queries.page_texts(spark, medium_dir).drop("by_host").collect())
    assert actual == [
        (page_id, url, extract_article(page), len(extract_article(page)))
        for page_id, url, page in pages
    ]


def test_shard_manifest_covers_every_document(spark, small_dir, texts):
    manifest = sorted(queries.shard_manifest(spark, small_dir).collect())
    assert [row[:4] for row in manifest] == [
        (doc_id, len(text.encode()) + 1, zlib.crc32(text.encode()), "key")
        for doc_id, text in texts.items()
    ]
    assert {row.shard for row in manifest} == set(range(8))
    assert {row.grown_shard for row in manifest if row.grown_shard != row.shard} == {8}


def test_benchmark_overlap_matches_brute_force(spark, small_dir, texts):
    items = read_parquet_rows(small_dir, "benchmark", "item_id", "text")
    expected = []
    for doc_id, text in texts.items():
        word_count, hits, matches = brute_force.overlap(text, items, 13)
        digest = sha256(",".join(matches).encode()).hexdigest()
        expected.append(
            (
                doc_id,
                word_count,
                hits,
                len(matches),
                digest,
                hits > 0 and 20 * hits >= word_count,
            )
        )
    assert sorted(queries.benchmark_overlap(spark, small_dir).collect()) == expected


def test_class_based_model_beats_unigram_baseline_on_holdout(spark, small_dir, texts):
    actual = (
        queries.language_model_scores(spark, small_dir).toPandas().sort_values("doc_id")
    )
    train_texts = [
        text for doc_id, text in texts.items() if zlib.crc32(b"%d" % doc_id) % 7 != 2
    ]
    expected = np.array(brute_force.unigram_scores(train_texts, list(texts.values())))
    assert actual[["n_tokens", "n_known", "base_score"]].to_numpy() == pytest.approx(
        expected
    )
    assert set(actual.train_tokens) == {actual.n_tokens[~actual.held_out].sum()}
    assert (
        actual.score[actual.held_out].sum() > actual.base_score[actual.held_out].sum()
    )


def test_sequence_packing_preserves_token_ids_with_little_padding(
    spark, small_dir, texts, tokenizer_file
):
    chunks = queries.packed_pieces(spark, small_dir).toPandas()
    tokenizer = Tokenizer.from_file(tokenizer_file)
    token_ids = {
        doc_id: tokenizer.encode(text, add_special_tokens=False).ids + [2]
        for doc_id, text in texts.items()
    }
    for chunk in chunks.itertuples():
        chunk_tokens = np.array(
            token_ids[chunk.doc_id][chunk.start : chunk.start + chunk.length], "<u4"
        )
        assert (chunk.ids_crc32, chunk.doc_tokens) == (
            zlib.crc32(chunk_tokens),
            len(token_ids[chunk.doc_id]),
        )
    assert chunks.length.sum() == sum(map(len, token_ids.values()))
    assert chunks.sequence_id.nunique() <= chunks.length.sum() / 4096 + 2
