import re

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from clickloom.llm.common import joins
from clickloom.llm.common.batches import slice_text_batches
from clickloom.llm.common.documents import sample_labelled_documents, lower_ascii
from clickloom.llm.common.words import NON_ALPHANUMERIC, Words
from clickloom.runtime.scratch import materialize
from tests.llm.samples import table
from tests.plans import get_largest_task_share

TEXTS = st.lists(
    st.none() | st.text("abAB1é😀É \t\n\r\x00\x1c .,", max_size=30), max_size=6
)


def split(words):
    tokens = words.strings().to_pylist()
    return [tokens[start:stop] for start, stop in zip(words.bounds, words.bounds[1:])]


@given(TEXTS)
@settings(deadline=None)
def test_tokenization_matches_reference_regexes(texts):
    lowercased = [(text or "").encode().lower().decode() for text in texts]
    sliced = pa.array(["skipped", *texts], pa.string())[1:]
    assert split(Words(sliced)) == [
        re.findall(r"[^\x20\x09-\x0D]+", text) for text in lowercased
    ]
    assert split(Words(sliced, NON_ALPHANUMERIC, marks=b".")) == [
        re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+|\.", text) for text in lowercased
    ]


def test_word_hash_depends_on_every_byte():
    variants = {
        "a" * prefix_len + char + "a" * suffix_len
        for prefix_len in range(50)
        for suffix_len in range(9)
        for char in "b\0"
    }
    hashes = Words(pa.array([" ".join(variants)] * 2)).hashes().reshape(2, -1)
    assert len(set(hashes[0])) == len(variants) and (hashes[0] == hashes[1]).all()


def test_batch_slices_are_bounded_and_preserve_all_rows():
    batch = pa.record_batch({"text": ["aa", None, "b" * 50, "cc", "dd", "ee"]})
    result = [
        batch_slice["text"].to_pylist()
        for batch_slice in slice_text_batches([batch], 6)
    ]
    assert result == [["aa", None], ["b" * 50], ["cc", "dd"], ["ee"]]


def test_lower_ascii_changes_only_ascii_letters(spark):
    lowercased_df = table(spark, [(1, "AbZ"), (2, "ÄİK Z")]).select(
        lower_ascii(F.col("text"))
    )
    assert {text for (text,) in lowercased_df.collect()} == {"abz", "Äİk z"}


def test_skew_join_distributes_hot_key_across_tasks(spark, many_tasks):
    df = spark.range(0, 4000, 1, 8).withColumn(
        "key", F.when(F.col("id") % 2 == 0, -1).otherwise(F.col("id"))
    )
    counts_df = materialize(df.groupBy("key").agg(F.count("*").alias("members")))
    joined_df = joins.join_skewed_groups(df, counts_df, "key")
    assert dict(joined_df.groupBy("members").count().collect()) == {1: 2000, 2000: 2000}
    assert get_largest_task_share(joined_df) < 0.1


def test_bloom_filter_has_no_false_negatives_even_when_saturated(spark, monkeypatch):
    df = spark.range(3000).select(F.nullif("id", F.lit(7)).alias("key"))
    keys_df = df.filter("key IS NULL OR key < 100")
    assert joins.BloomFilter(keys_df, "key").possible(df).count() == 100
    monkeypatch.setattr(joins, "SIEVE_SLOTS", 4)
    saturated_filter = joins.BloomFilter(keys_df, "key")
    candidate_keys = {key for (key,) in saturated_filter.possible(df).collect()}
    assert candidate_keys > {key for (key,) in keys_df.collect()}
    assert saturated_filter.impossible(df).count() == 3000 - len(candidate_keys)


def test_sample_respects_row_limit_and_ignores_invalid_labels(spark):
    docs = table(
        spark,
        [(doc_id, f"text {doc_id}") for doc_id in range(30)]
        + [(0, "another"), (None, "x")],
    )
    label_rows = [(doc_id, 1) for doc_id in range(10, 99)] + [
        (0, 1),
        (0, 0),
        (1, None),
        (None, 1),
    ]
    labels = table(spark, label_rows, "doc_id long, grade int")
    assert sample_labelled_documents(docs, labels, "grade", 5).count() == 5
    result = dict(
        sample_labelled_documents(docs, labels, "grade", 500)
        .select("text", "label")
        .collect()
    )
    assert result == {"another": 0} | {f"text {doc_id}": 1 for doc_id in range(10, 30)}
