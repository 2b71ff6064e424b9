import pytest
from clickloom.operators import lookups
from clickloom.operators.lookups import KeyedTable
from tests.plans import get_physical_plan


@pytest.fixture
def table(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": 1000})
    return spark.range(-60_000, 60_000).selectExpr(
        "id AS ip", "string(id % 3) AS kind", "id * 2 AS total"
    )


@pytest.fixture
def wanted(spark):
    return spark.range(-60_000, 70_000, 20).selectExpr(
        "int(nullif(id, 0)) AS ip", "string(id % 3) AS kind"
    )


@pytest.mark.parametrize("bits", [lookups.MAX_SIEVE_BITS, 100], ids=["roomy", "full"])
def test_bitmap_prefilter_preserves_join_results(table, wanted, monkeypatch, bits):
    monkeypatch.setattr(lookups, "MAX_SIEVE_BITS", bits)
    matched_df = KeyedTable(["ip", "kind"], table).matching(wanted).rows
    assert (
        "bitmap_construct_agg" in get_physical_plan(matched_df)
        and matched_df.columns == table.columns
    )
    assert sorted(row.total for row in matched_df.collect()) == [
        2 * ip for ip in range(-60_000, 60_000, 20) if ip
    ]


def test_bitmap_prefilter_drops_most_unmatched_keys(table, wanted):
    assert 5999 <= lookups._prefilter_by_key_hash(table, wanted).count() < 15_000
