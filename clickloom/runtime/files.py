"""File utilities for any Hadoop-compatible file system (HDFS, object stores, local)."""

from __future__ import annotations

import json
import posixpath
import uuid
from typing import Any

from pyspark.sql import SparkSession


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def join(folder: str, *parts: str) -> str:
    """Join `folder` and `parts` into a single path."""
    return posixpath.join(str(folder), *parts)


def parent(path: str) -> str:
    """Return the parent directory of `path`."""
    return posixpath.dirname(str(path).rstrip("/")) or "."


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def require_absent(spark: SparkSession, path: str) -> None:
    """Raise `FileExistsError` if `path` already exists."""
    if exists(spark, path):
        raise FileExistsError(f"{path} exists already")


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted non-hidden entry names in `folder`, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith((".", "_")))


def list_files(spark: SparkSession, path: str, pattern: str = "*") -> list[str]:
    """Return sorted file paths matching the glob `pattern`, non-recursively. `path` may itself be a file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        raise FileNotFoundError(path)
    statuses = fs.listStatus(
        hadoop_path, getattr(spark._jvm, "org.apache.hadoop.fs.GlobFilter")(pattern)
    )
    return sorted(status.getPath().toString() for status in statuses if status.isFile())


def copy(spark: SparkSession, source: str, target: str) -> None:
    """Copy a file to a new path."""
    file_util = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil")
    delete_source = overwrite = False
    conf = spark._jsc.hadoopConfiguration()
    if not file_util.copy(
        *_get_fs_and_path(spark, source),
        *_get_fs_and_path(spark, target),
        delete_source,
        overwrite,
        conf,
    ):
        raise OSError(f"could not copy {source}")


def read_first_line(spark: SparkSession, path: str, line_end: str | None) -> str:
    """Read the first line of a possibly compressed text file. If `line_end` is None, stop at LF or CR."""
    codec_factory_cls, line_reader_cls, text_cls = (
        getattr(spark._jvm, f"org.apache.hadoop.{name}")
        for name in (
            "io.compress.CompressionCodecFactory",
            "util.LineReader",
            "io.Text",
        )
    )
    fs, hadoop_path = _get_fs_and_path(spark, path)
    codec = codec_factory_cls(fs.getConf()).getCodec(hadoop_path)
    line = text_cls()
    stream = fs.open(hadoop_path)
    try:
        stream = codec.createInputStream(stream) if codec else stream
        (
            line_reader_cls(stream, line_end.encode())
            if line_end
            else line_reader_cls(stream)
        ).readLine(line)
    finally:
        stream.close()
    return line.copyBytes().decode(errors="replace")


def publish(spark: SparkSession, draft: str, target: str) -> None:
    """Rename a staged file or directory to its final path. An existing target is never overwritten."""
    require_absent(spark, target)
    fs, hadoop_path = _get_fs_and_path(spark, target)
    fs.mkdirs(hadoop_path.getParent())
    if not fs.rename(_get_fs_and_path(spark, draft)[1], hadoop_path):
        raise OSError(f"could not move {draft} to {target}")


def write_json(spark: SparkSession, path: str, content: Any) -> None:
    """Write a small JSON file to a new path via a staging file, so readers never see a partial write."""
    staging_path = join(parent(path), f"_draft-{uuid.uuid4().hex}")
    fs, hadoop_path = _get_fs_and_path(spark, staging_path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(json.dumps(content).encode())
    finally:
        stream.close()
    publish(spark, staging_path, path)


def read_json(spark: SparkSession, path: str) -> Any:
    """Read a small JSON file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(stream.readAllBytes())
    finally:
        stream.close()


class ManagedFolder:
    """A new, uniquely named subdirectory of `under`.

    The library only deletes these directories, so a job cannot delete data it did not create.
    When used as a context manager, the directory is deleted on exit.
    """

    def __init__(self, spark: SparkSession, under: str, purpose: str):
        self.name = f"{purpose}-{uuid.uuid4().hex}"
        self.path = join(under, self.name)
        self._system, self._location = _get_fs_and_path(spark, self.path)
        self._system.mkdirs(self._location)

    def child(self, *parts: str) -> str:
        """Return a path inside the directory."""
        return join(self.path, *parts)

    def remove(self) -> None:
        """Delete the directory and its contents immediately."""
        self._system.cancelDeleteOnExit(self._location)
        self._system.delete(self._location, True)

    def remove_at_exit(self) -> None:
        """Mark the directory for deletion when the application exits."""
        self._system.deleteOnExit(self._location)

    def __enter__(self) -> ManagedFolder:
        return self

    def __exit__(self, *_exc_info) -> None:
        self.remove()
