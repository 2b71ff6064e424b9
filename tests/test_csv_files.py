import gzip

import pytest
from clickloom.sources.lines import DataLines
from tests.samples import VALID_LINE, HEADER, write_files


def numbered(start, stop):
    return [f"{ip},3,1,13,100,2024-03-31 02:30:00,,0" for ip in range(start, stop)]


@pytest.fixture
def uneven_files(tmp_path):
    """Write files whose IPs increase in file name order.

    The largest file, which Spark reads first, sorts in the middle.
    """
    ip_ranges = {
        "B.csv": (0, 30),
        "a.csv": (30, 30),
        "b.csv": (30, 3000),
        "c.csv": (3000, 4000),
    }
    input_dir = write_files(
        tmp_path,
        {
            name: [HEADER, *numbered(*ip_range), ""]
            for name, ip_range in ip_ranges.items()
        },
    )
    (tmp_path / "d.csv.gz").write_bytes(
        gzip.compress("\n".join([HEADER, *numbered(4000, 4100)]).encode())
    )
    return input_dir


def test_line_ranges_follow_file_order(spark, uneven_files, either_size):
    lines = DataLines(spark, uneven_files)
    assert lines.size == 4100
    actual = sorted(
        (row.row_pos, row.line_text) for row in lines.between(2500, 1550).collect()
    )
    assert actual == list(enumerate(numbered(2500, 4050), start=2500))
