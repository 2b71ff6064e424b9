"""Small edge-case datasets for tests. All data is synthetic, including the malformed lines."""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from clickloom.schema import ID_COLUMNS
from clickloom.sources.tables import SCHEMAS

START = datetime(2024, 3, 30, 20)
HOT_IDS = {"ip": 4_294_967_295, "app": 3, "device": 300, "os": 13, "channel": 100}

HEADER = "ip,app,device,os,channel,click_time,attributed_time,is_attributed"
VALID_LINE = "7,3,1,13,100,2024-03-31 02:30:00,,0"
BOUNDARY_VALUES_LINE = "0004294967295,,,,065535,2024-03-31 02:30:00,,0"

# Malformed lines for the `HEADER` schema, mapped to their expected rejection reasons.
MALFORMED_LINES = {
    "7,3,1": "field_count",
    VALID_LINE + ",": "field_count",
    VALID_LINE + VALID_LINE: "field_count",
    " ": "field_count",
    "ü" * 20_000: "field_count",
    HEADER: "ip",
    "4294967296,3,1,13,100,2024-03-31 02:30:00,,0": "ip",
    "9" * 40 + ",3,1,13,100,2024-03-31 02:30:00,,0": "ip",
    '"7",3,1,13,100,2024-03-31 02:30:00,,0': "ip",
    "7,+3,1,13,100,2024-03-31 02:30:00,,0": "app",
    "7,65536,1,13,100,2024-03-31 02:30:00,,0": "app",
    "7,3,６,13,100,2024-03-31 02:30:00,,0": "device",
    "7,3,1.0,-13,100,2024-03-31 02:30:00,,0": "device",
    "7,3,1, 13,100,2024-03-31 02:30:00,,0": "os",
    "7,3,1,13,100 ,2024-03-31 02:30:00,,0": "channel",
    "7,3,1,13,100,,,0": "click_time",
    "7,3,1,13,100,2023-02-29 02:30:00,,0": "click_time",
    "7,3,1,13,100,2024-03-31 24:00:00,,0": "click_time",
    "7,3,1,13,100,2024-03-31 23:59:60,,0": "click_time",
    "7,3,1,13,100,2024-3-31 02:30:00,,0": "click_time",
    "7,3,1,13,100,2024-03-31T02:30:00,,0": "click_time",
    "7,3,1,13,100,2024-03-31 02:30:00.5,,0": "click_time",
    "7,3,1,13,100,2024-03-31 02:30:00,,": "is_attributed",
    "7,3,1,13,100,2024-03-31 02:30:00,,2": "is_attributed",
    "7,3,1,13,100,2024-03-31 02:30:00,,01": "is_attributed",
    "7,3,1,13,100,2024-03-31 02:30:00,,0\r": "is_attributed",
}

INPUT_FILES = {
    "a long+odd 100%.csv": [
        HEADER,
        *(f"{ip},3,1,13,100,2024-02-29 00:00:00,,1" for ip in range(1500)),
    ],
    "damaged.csv": [
        HEADER,
        VALID_LINE,
        "",
        *MALFORMED_LINES,
        VALID_LINE,
        BOUNDARY_VALUES_LINE,
    ],
    "Reordered.csv": [
        "click_time,bid,is_attributed,channel,os,device,app,ip,ip,note",
        "2024-04-01 00:00:00,0.5,1,5,4,3,2,1,x,",
        "2024-04-01 00:00:01,-1234567890123456789,0,5,4,3,2,1,2,",
    ],
    "only_header.csv": [HEADER],
    "empty_header.csv": ["", HEADER, VALID_LINE, "12"],
    "é_capitals.csv": [HEADER.replace(",os", ",OS"), VALID_LINE],
}

# File names that Spark's readers skip or treat as glob patterns, plus a byte-order mark, which they strip.
SPECIAL_NAME_FILES = {
    "_late.csv": [HEADER, VALID_LINE, "7,3"],
    ".x.csv": [HEADER, "x", VALID_LINE, VALID_LINE],
    "[a]{b,c}*.csv": [HEADER, VALID_LINE],
    "marked.csv": [f"\ufeff{HEADER}", VALID_LINE],
}


def create_dataframe(spark: SparkSession, rows: list[dict], schema: str) -> DataFrame:
    """Create a DataFrame from rows, using Arrow to avoid starting Python workers."""
    struct = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(struct)), struct
    )


def clicks(count: int, seed: int, first_row_id: int = -5_000) -> list[dict]:
    """Generate shuffled clicks with nulls, tied timestamps, late-arriving rows and large row ID gaps.

    About a third share the same five IDs (a hot key). Timestamps span a month boundary and a
    daylight saving time transition. Only app 1 has a high conversion rate.
    """
    rng = random.Random(seed)
    rows, row_id = [], first_row_id
    for i in range(count):
        row_id += rng.choice([1, 1, 2, 50, 10**9])
        click_time = START + timedelta(seconds=i * 200_000 // count // 600 * 600)
        click_time -= timedelta(seconds=rng.choice([0] * 8 + [5, 86_400, 86_405]))
        ids = dict(HOT_IDS)
        if rng.random() > 1 / 3:
            ids = {
                name: rng.choice([None, HOT_IDS[name], *range(3), *range(3)])
                for name in ID_COLUMNS
            }
            ids["ip"] = rng.choice([None, HOT_IDS["ip"], *range(25)])
        label = int(rng.random() < (0.7 if ids["app"] == 1 else 0.03))
        delay = timedelta(seconds=rng.choice([-5, 60, 86_405]))
        timestamps = {
            "click_time": click_time,
            "attributed_time": click_time + delay if label and i % 5 else None,
        }
        rows.append({"row_id": row_id, **ids, **timestamps, "is_attributed": label})
    rng.shuffle(rows)
    return [{"click_id": click_id, **row} for click_id, row in enumerate(rows)]


def labelled(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Create a DataFrame of labelled clicks with the `train_clicks` schema."""
    return create_dataframe(spark, rows, SCHEMAS["train_clicks"])


def create_unlabelled_clicks(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Create a DataFrame of clicks to score with the `test_clicks` schema."""
    return create_dataframe(spark, rows, SCHEMAS["test_clicks"])


def events(count: int = 300) -> list[dict]:
    """Generate events with near-identical event types, NaNs, duplicate IDs and null timestamps.

    A third are exact duplicates of a single row.
    """
    rng = random.Random(3)
    rows = [
        {
            "event_id": rng.randrange(count // 3),
            "ts": rng.choice(
                [None, *[START + timedelta(milliseconds=rng.randrange(10**8))] * 6]
            ),
            "user_id": rng.choice([None, *range(6)]),
            "event_type": rng.choice(
                [None, "", " ", "view", "View", "view ", "café", "café"]
            ),
            "value": rng.choice([None, float("nan"), 0.1, rng.uniform(-5, 5)]),
        }
        for _ in range(count * 2 // 3)
    ]
    duplicate_row = {
        "event_id": 40,
        "ts": START,
        "user_id": 2,
        "event_type": "view",
        "value": 0.1,
    }
    return rows + [duplicate_row] * (count // 3)


def build_all_tables(labelled_clicks: int = 600) -> dict[str, list[dict]]:
    """Build sample rows for every table in a data directory, keyed by table name."""
    test_clicks = clicks(150, seed=2)
    lines = [
        {"file_name": name, "line_no": line_no, "line_text": text}
        for name, file_lines in (INPUT_FILES | SPECIAL_NAME_FILES).items()
        for line_no, text in enumerate(file_lines, start=1)
    ]
    return {
        "train_clicks": clicks(labelled_clicks, seed=1),
        "test_clicks": test_clicks,
        "score_template": [
            {"click_id": row["click_id"]} for row in reversed(test_clicks)
        ],
        "click_file_lines": lines[::-1],
        "feature_requests": [
            {
                "request_id": 1,
                "feature_kind": "var",
                "group_cols": ["app"],
                "counted": "ip",
            },
            {
                "request_id": 2,
                "feature_kind": "countuniq",
                "group_cols": ["os"],
                "counted": "os",
            },
            {
                "request_id": 3,
                "feature_kind": "prevClick",
                "group_cols": ["hour", "os"],
                "counted": "x",
            },
            {
                "request_id": 4,
                "feature_kind": "mean",
                "group_cols": ["app"],
                "counted": "is_attributed",
            },
        ],
        "events": events(),
    }


def write_tables(
    spark: SparkSession, data_dir: Path, tables: dict[str, list[dict]]
) -> None:
    """Write each table to the data directory as Parquet."""
    for name, rows in tables.items():
        create_dataframe(spark, rows, SCHEMAS[name]).write.parquet(
            str(data_dir / f"{name}.parquet")
        )


def write_files(
    directory: Path, lines_by_name: dict[str, list[str]], line_end: str = "\n"
) -> str:
    """Write text files to the directory and return its path."""
    directory.mkdir(parents=True, exist_ok=True)
    for name, lines in lines_by_name.items():
        (directory / name).write_bytes(
            "".join(line + line_end for line in lines).encode()
        )
    return str(directory)
