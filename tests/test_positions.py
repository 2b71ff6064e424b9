import pytest

from clickloom.operators import positions
from clickloom.operators.positions import RowOrder, head, with_position
from clickloom.plans.splits import RowRange, DatasetSplits, holdout
from clickloom.sources.tables import read_table
from tests.plans import get_physical_plan
from tests.samples import create_dataframe

IDS = sorted({-(2**63), 2**63 - 1, *range(-40, 40), *(3**power for power in range(39))})


@pytest.fixture
def rows(spark):
    return create_dataframe(
        spark, [{"row_id": row_id} for row_id in IDS[1::2] + IDS[::2]], "row_id bigint"
    )


def collect_sorted_ids(df):
    return sorted(row.row_id for row in df.collect())


@pytest.mark.parametrize("histogram_bits", [3, positions.HISTOGRAM_BITS])
def test_lookup_by_position_handles_sparse_ids(rows, monkeypatch, histogram_bits):
    monkeypatch.setattr(positions, "HISTOGRAM_BITS", histogram_bits)
    order = RowOrder(rows)
    target_positions = [0, 1, 50, len(IDS) - 1]
    assert [order.id_at(position) for position in target_positions] == [
        IDS[position] for position in target_positions
    ]
    with pytest.raises(IndexError):
        order.id_at(len(IDS))


@pytest.mark.parametrize(
    ("skip", "take"), [(0, None), (0, 0), (3, 10), (100, 1000), (1000, 5)]
)
def test_row_ranges_match_list_slices(rows, skip, take):
    assert (
        collect_sorted_ids(rows.filter(RowOrder(rows).between(skip, take)))
        == IDS[skip:][:take]
    )


def test_positions_are_contiguous(rows, either_size):
    assert sorted(map(tuple, with_position(rows, "at").collect())) == list(
        zip(IDS, range(len(IDS)))
    )


def test_range_filter_is_pushed_down_to_scan(spark, small_dir):
    head_df = head(read_table(spark, small_dir, "train_clicks"), 7)
    assert "LessThan(row_id" in get_physical_plan(head_df)
    assert head_df.count() == 7


def test_holdout_takes_last_rows_and_split_reads_prune_partitions(rows, tmp_path):
    splits = DatasetSplits.write(
        rows.withColumn("split_name", holdout(rows, valid_rows=2)),
        str(tmp_path / "sets"),
    )
    assert collect_sorted_ids(splits.valid) == IDS[-2:]
    assert collect_sorted_ids(splits.labelled) == IDS
    assert splits.sizes() == {"train": len(IDS) - 2, "valid": 2, "test": 0}
    assert "PartitionFilters: [isnotnull(split_name" in get_physical_plan(splits.train)


def test_scope_name_reflects_effective_row_range():
    assert RowRange().scope(100) == RowRange(0, 500).scope(100) == "0_100"
    assert RowRange(10, 20).scope(100) == "10_30"
    assert RowRange.working_range(184_903_890) == (74_903_889, 100_000_000)
