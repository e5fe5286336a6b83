"""An append-only table with idempotent writes, so rerunning a job does not create duplicates."""

from __future__ import annotations

import hashlib
import json

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from hoopmart.storage.paths import Folder, get_compression_codec, escape_glob, write_new
from hoopmart.tables import Table

_COMMIT_NUMBER_GLOB = "[0-9]" * 10
# Spark's readers skip names that begin with an underscore.
_SLIP = "_delivery.json"
_INDEX = "_index"
_CLAIMS = "_claims"


def _format_commit_dir(number: int) -> str:
    return f"{number:010d}"


def _get_claims_path(label: str) -> str:
    return f"{_CLAIMS}/{hashlib.sha256(label.encode()).hexdigest()[:32]}"


class CommitLog:
    """Commits each append atomically as a numbered subdirectory, at most once per label.

    A claim marker maps the label to its commit number just before the commit is published, so appends never need to
    list earlier commits. A claim is valid only if that commit has the same label, so a crash between the two steps is
    safe.
    """

    def __init__(self, spark: SparkSession, path: str, table: Table):
        self.folder = Folder(spark, path)
        self.table = table

    def read(self) -> DataFrame:
        return self._read(self.folder.path if self.folder.exists() else None)

    def read_last(self) -> DataFrame:
        """Read the rows of the latest commit."""
        latest_commit = self.folder.last_number(_format_commit_dir)
        return self._read(
            self.folder / _format_commit_dir(latest_commit) if latest_commit else None
        )

    def read_index(self, table: Table) -> DataFrame:
        """Read the ``index`` rows of all commits."""
        spark = self.folder.spark
        pattern = f"{_COMMIT_NUMBER_GLOB}/{_INDEX}"
        if not self.folder.last_name(pattern):
            return table.empty(spark)
        return spark.read.load(
            f"{escape_glob(self.folder.path)}/{pattern}/part-*", "parquet", table.schema
        )

    def append(
        self,
        df: DataFrame,
        label: str,
        origin: str = "",
        rows_per_file: int = 0,
        index: DataFrame | None = None,
    ) -> int:
        """Append the rows unless ``label`` is already committed, and return the row count of that label's commit.

        ``origin`` identifies the input. Reusing a label with a different origin raises ``ValueError``. The optional
        ``index`` is committed atomically with the rows but is hidden from readers of the table.
        """
        if metadata := self._slip(label):
            if metadata["origin"] != origin:
                raise ValueError(
                    f"{label!r} has already been delivered to {self.folder.path} from other input"
                )
            return metadata["rows"]
        temp_dir = self.folder.draft_name()
        observation = Observation()
        df = df.selectExpr(*self.table.columns).observe(
            observation, F.count("*").alias("rows")
        )
        codec = get_compression_codec(self.table.format)
        write_new(
            df,
            self.folder / temp_dir,
            self.table.format,
            maxRecordsPerFile=rows_per_file,
            compression=codec,
        )
        if index is not None:
            write_new(index, self.folder / f"{temp_dir}/{_INDEX}")
        self.folder.write_text(
            f"{temp_dir}/{_SLIP}",
            json.dumps({"label": label, "origin": origin, **observation.get}),
        )
        commit_dir = _format_commit_dir(self.folder.last_number(_format_commit_dir) + 1)
        self.folder.create(f"{_get_claims_path(label)}/{commit_dir}")
        self.folder.publish(temp_dir, commit_dir)
        return observation.get["rows"]

    def origin_of(self, label: str) -> str | None:
        """Return the origin of the commit with this label, or None if there is no such commit."""
        return metadata["origin"] if (metadata := self._slip(label)) else None

    def _slip(self, label: str) -> dict | None:
        """Return the commit metadata for this label, if any. Only the label's latest claim can have succeeded."""
        commit_dir = self.folder.last_name(
            f"{_get_claims_path(label)}/{_COMMIT_NUMBER_GLOB}"
        )
        if not commit_dir or not self.folder.exists(commit_dir):
            return None
        metadata = json.loads(self.folder.read_text(f"{commit_dir}/{_SLIP}"))
        return metadata if metadata["label"] == label else None

    def _read(self, path: str | None) -> DataFrame:
        spark, table = self.folder.spark, self.table
        if path is None:
            return table.empty(spark)
        return spark.read.load(
            escape_glob(path), table.format, table.schema, recursiveFileLookup=True
        )
