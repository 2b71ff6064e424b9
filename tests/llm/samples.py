"""Synthetic test documents generated from random syllables."""

from __future__ import annotations

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from clickloom.llm.tables import TABLE_SCHEMAS

SYLLABLES = "ba ke li mo nu pra sti vo zé ña gul tor".split()

# Names that collide with the operators' internal columns or require quoting.
CONFLICTING_COLUMN_NAMES = """
    row key kept members document content score label draw host node part range start count a.b `odd`
    """.split()


def words(count: int, seed: object) -> list[str]:
    rng = random.Random(f"words {seed}")
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(count)]


def prose(word_count: int, seed: object) -> str:
    """Generate `word_count` random words, grouped into seven-word sentences."""
    tokens = words(word_count, seed)
    return " ".join(
        " ".join(tokens[i : i + 7]).capitalize() + "." for i in range(0, word_count, 7)
    )


def replace_random_words(text: str, n_replacements: int, seed: object) -> str:
    """Replace `n_replacements` randomly chosen words with new tokens."""
    rng = random.Random(f"edits {seed}")
    tokens = text.split()
    for i in rng.sample(range(len(tokens)), n_replacements):
        tokens[i] = f"edit{rng.getrandbits(40)}"
    return " ".join(tokens)


# Exceeds the size of the batch slices in which tasks process text.
LONG_TEXT = prose(200_000, "long")

EDGE_CASE_DOCUMENTS = [
    (1, None),
    (2, ""),
    (3, " \t\n"),
    (4, "One"),
    (5, prose(40, "repeated")),
    (5, prose(40, "repeated")),
    (6, prose(40, "first of an id")),
    (6, prose(40, "second of an id")),
    (None, prose(40, "no id")),
    (None, None),
    (-(2**63), "ÄÖ İ ǅ   \x00 😀" + "x" * 5000),
    (2**63 - 1, LONG_TEXT),
]


def table(
    spark: SparkSession, rows: list[tuple], schema: str = TABLE_SCHEMAS["documents"]
) -> DataFrame:
    """Create a DataFrame with three partitions from the given rows."""
    struct_type = StructType.fromDDL(schema)
    arrow_table = pa.Table.from_pylist(
        [dict(zip(struct_type.names, row)) for row in rows],
        to_arrow_schema(struct_type),
    )
    return spark.createDataFrame(arrow_table, struct_type).repartition(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *(F.lit(f"own {name}").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def to_sorted_tuples(rows) -> list[tuple]:
    """Convert rows to tuples, sorted by repr for a null-safe ordering."""
    return sorted(map(tuple, rows), key=repr)
