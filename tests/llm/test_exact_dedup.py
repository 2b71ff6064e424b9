import pytest
from pyspark.sql import functions as F

from clickloom.llm.common.documents import lower_ascii
from clickloom.llm.dedup.exact import drop_exact_duplicates, find_exact_duplicates
from tests.llm.samples import LONG_TEXT, EDGE_CASE_DOCUMENTS, to_sorted_tuples, table

ROWS = [
    (5, "Same"),
    (2, "same"),
    (9, "SAME"),
    (4, "säme"),
    (3, "sÄme"),
    (7, "same "),
    (None, "same"),
]


def test_keeps_smallest_id_among_exact_duplicates(spark):
    result = (
        find_exact_duplicates(table(spark, ROWS))
        .filter("group_size > 1 OR NOT kept")
        .collect()
    )
    assert to_sorted_tuples(result) == [(2, 2, 2, True), (None, 2, 2, False)]


@pytest.mark.parametrize("collides", [False, True])
def test_groups_by_normalised_text_despite_hash_collisions(spark, collides):
    hash_kwargs = (
        {"hash_of": lambda content: F.length(content).cast("string").cast("binary")}
        if collides
        else {}
    )
    result = find_exact_duplicates(
        table(spark, ROWS), lower_ascii, "largest", **hash_kwargs
    ).collect()
    duplicates = [(doc_id, 9, 4, doc_id == 9) for doc_id in (5, 2, 9, None)]
    assert to_sorted_tuples(result) == to_sorted_tuples(
        duplicates + [(doc_id, doc_id, 1, True) for doc_id in (4, 3, 7)]
    )


def test_long_texts_are_compared_in_full(spark):
    docs = table(
        spark, [(1, LONG_TEXT + "a"), (2, LONG_TEXT + "b"), (3, LONG_TEXT + "a")]
    )
    assert dict(find_exact_duplicates(docs).select("doc_id", "keep_id").collect()) == {
        1: 1,
        2: 2,
        3: 1,
    }


def test_preserves_columns_and_keeps_one_row_per_text(odd_docs):
    deduplicated_df = drop_exact_duplicates(odd_docs)
    assert deduplicated_df.columns == odd_docs.columns
    expected = set(EDGE_CASE_DOCUMENTS) - {(2, ""), (None, None)}
    assert to_sorted_tuples(
        row[:2] for row in deduplicated_df.collect()
    ) == to_sorted_tuples(expected)


def test_empty_input_returns_no_rows_and_invalid_keep_raises(no_docs):
    assert drop_exact_duplicates(no_docs).collect() == []
    with pytest.raises(ValueError, match="keep"):
        find_exact_duplicates(no_docs, keep="newest")
