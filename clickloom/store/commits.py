"""Commit multiple Parquet tables atomically.

Tables are written to a new directory under `<root>/data`. They become visible only once a numbered
commit record under `<root>/commits` references that directory, so readers never see partial output
from an interrupted job, and nothing is overwritten. Each root supports one writer at a time.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass
from functools import lru_cache
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from clickloom.operators.lookups import KeyedTable
from clickloom.runtime import files


@dataclass(frozen=True)
class Commit:
    """One record: its number, the folder that holds the tables, their schemas, and the writer's own notes."""

    number: int
    folder: str
    schemas: dict[str, dict]
    notes: dict[str, Any]


class CommitLog:
    """The commit log of one root directory. Tables in `sorted_by` are written sorted by the given keys."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        sorted_by: Mapping[str, Sequence[str]] | None = None,
    ):
        self._spark = spark
        self._root = root
        self._count = 0
        self.sorted_by = dict(sorted_by or {})
        self.numbered = lru_cache(maxsize=128)(self._read_record)

    def last(self) -> Commit | None:
        """Return the latest commit, if any. Commit numbers are contiguous, which allows a binary search."""
        count, step = self._count, 1
        while files.exists(self._spark, self._record(count + step)):
            count, step = count + step, step * 2
        while step := step // 2:
            count += step * files.exists(self._spark, self._record(count + step))
        self._count = count
        return self.numbered(count) if count else None

    def newest_first(self) -> Iterator[Commit]:
        """Iterate over the commits from newest to oldest, reading each one lazily."""
        latest = self.last()
        return map(self.numbered, range(latest.number if latest else 0, 0, -1))

    def read(self, table: str, commits: Sequence[Commit]) -> DataFrame:
        """Read the rows that the given commits wrote to a table."""
        schema = StructType.fromJson(commits[-1].schemas[table])
        return self._spark.read.schema(schema).parquet(
            *(self.path(table, commit) for commit in commits)
        )

    def path(self, table: str, commit: Commit) -> str:
        """Return the path of the data that `commit` wrote to `table`."""
        return files.join(self._root, "data", commit.folder, table)

    @contextmanager
    def commit(self, **metadata: Any) -> Iterator[PendingCommit]:
        """Yield a pending commit, and publish it if the `with` block exits without an exception."""
        number = latest.number + 1 if (latest := self.last()) else 1
        folder = files.ManagedFolder(
            self._spark, files.join(self._root, "data"), "commit"
        )
        commit = Commit(number, folder.name, {}, metadata)
        yield PendingCommit(self, commit, folder)
        files.write_json(self._spark, self._record(number), asdict(commit))

    def _read_record(self, number: int) -> Commit:
        return Commit(
            **files.read_json(self._spark, self._record(number)) | {"number": number}
        )

    def _record(self, number: int) -> str:
        return files.join(self._root, "commits", f"{number:010d}.json")


@dataclass(frozen=True)
class PendingCommit:
    """An in-progress commit, not yet visible to readers."""

    log: CommitLog
    commit: Commit
    folder: files.ManagedFolder

    def write(self, table: str, df: DataFrame) -> DataFrame:
        """Write `df` to `table` in this commit, and read it back for use in subsequent writes."""
        path = self.log.path(table, self.commit)
        if table in self.log.sorted_by:
            KeyedTable(self.log.sorted_by[table], df).write_sorted(path)
        else:
            df.write.parquet(path)
        self.commit.schemas[table] = df.schema.jsonValue()
        return self.log.read(table, [self.commit])
