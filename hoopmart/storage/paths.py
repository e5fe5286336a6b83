"""File utilities built on the Hadoop FileSystem API, so they work on any storage that Spark can write to."""

from __future__ import annotations

import re
from collections.abc import Callable
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

# Hashes and JSON text compress poorly with Spark's default codec.
PARQUET_CODEC = "zstd"
# Each open Parquet file uses a few MB of task memory.
MAX_OPEN_FILES = 64


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that the path is matched literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def write_new(
    rows: DataFrame, path: str, file_format: str = "parquet", **options: object
) -> None:
    """Write to a directory that must not exist. The caller tracks completion, so no ``_SUCCESS`` marker is written."""
    rows.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", False).save(
        path, file_format, **options
    )


def get_compression_codec(file_format: str) -> str:
    """Return the compression codec for tables and topics. Human-readable formats are left uncompressed."""
    return PARQUET_CODEC if file_format == "parquet" else "none"


def with_concurrent_writers(rows: DataFrame) -> DataFrame:
    """Enable concurrent output writers, so a partitioned write sorts only after reaching the open file limit.

    This is a session-level setting, so the result is bound to a new session and the caller's session is unchanged.
    """
    spark = rows.sparkSession
    view_name = f"rows_{uuid4().hex}"
    write_session = spark.newSession()
    for name, value in spark.conf.getAll.items():
        if write_session.conf.isModifiable(name) or not name.startswith("spark."):
            write_session.conf.set(name, value)
    write_session.conf.set("spark.sql.maxConcurrentOutputFileWriters", MAX_OPEN_FILES)
    rows.createGlobalTempView(view_name)
    try:
        return write_session.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


class Folder:
    """A directory on a shared file system. Names are relative to it and may contain slashes."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._path_class(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    def _entry(self, name: str):
        return self._path_class(self / name)

    def _matches(self, pattern: str):
        return (
            self._files.globStatus(
                self._path_class(f"{escape_glob(self.path)}/{pattern}")
            )
            or []
        )

    @property
    def uri(self) -> str:
        """The fully qualified URI, which is independent of the working directory."""
        return self._files.makeQualified(self._entry("")).toString()

    def create(self, name: str = "") -> None:
        if not self.exists(name):
            self._files.mkdirs(self._entry(name))

    def exists(self, name: str = "") -> bool:
        return self._files.exists(self._entry(name))

    def names(self, pattern: str = "*") -> list[str]:
        """Return the sorted basenames of the entries that match a glob pattern."""
        return [status.getPath().getName() for status in self._matches(pattern)]

    def last_name(self, pattern: str) -> str | None:
        """Return the last item of ``names(pattern)`` without fetching the others, or None if nothing matches."""
        statuses = self._matches(pattern)
        return statuses[len(statuses) - 1].getPath().getName() if statuses else None

    def last_number(self, format_name: Callable[[int], str]) -> int:
        """Find the highest entry number (0 if none) by exponential search. Numbering must be contiguous from 1."""
        number, step = 0, 1
        while step:
            found = self.exists(format_name(number + step))
            number, step = (number + step, 2 * step) if found else (number, step // 2)
        return number

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._entry(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        stream = self._files.create(self._entry(name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def set_time(self, name: str, epoch_seconds: int) -> None:
        """Set a file's modification time, raising an error if the file system does not support it."""
        self._files.setTimes(self._entry(name), 1000 * epoch_seconds, -1)
        if (
            self._files.getFileStatus(self._entry(name)).getModificationTime()
            != 1000 * epoch_seconds
        ):
            raise OSError(
                f"the file system of {self.path} does not let modification times be set"
            )

    def draft_name(self) -> str:
        """Return a unique temporary name that Spark's readers skip. Call ``publish`` once the output is complete."""
        return f"_drafts/{uuid4().hex}"

    def publish(self, temp_name: str, name: str) -> None:
        """Atomically rename completed temporary output to its final name. Never overwrites an existing entry."""
        target = self._entry(name)
        self._files.mkdirs(target.getParent())
        if self._files.exists(target) or not self._files.rename(
            self._entry(temp_name), target
        ):
            raise FileExistsError(f"{self / name} was published by another writer")

    def publish_text(self, name: str, text: str) -> None:
        """Write a new text file atomically."""
        temp_name = self.draft_name()
        self.write_text(temp_name, text)
        self.publish(temp_name, name)


class ScratchFolder(Folder):
    """A randomly named temporary directory under ``parent``. The library never deletes any other kind of directory."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.name = f"{prefix}-{uuid4().hex}"
        super().__init__(spark, f"{parent.rstrip('/')}/{self.name}")

    def remove(self, name: str = "") -> None:
        self._files.delete(self._entry(name), True)
