"""Materialize intermediate results as Parquet in the cluster's shared checkpoint directory.

A staged table is computed once, survives executor loss, supports column pruning, and has size statistics that Spark
uses to decide whether to broadcast it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from typing import Self
from uuid import uuid4

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from hoopmart.storage.paths import ScratchFolder, write_new

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_local_folder: str | None = None
_cleanup_stack: ContextVar[ExitStack | None] = ContextVar("to_release", default=None)


def use_local_folder(path: str) -> None:
    """Set the staging directory for local-mode sessions that have no checkpoint directory."""
    global _local_folder
    _local_folder = path


def get_shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors, which must be configured on a cluster.

    In local mode, fall back to the directory passed to ``use_local_folder``, then to the SQL warehouse directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    return _local_folder or spark.conf.get("spark.sql.warehouse.dir")


def create_scratch_folder(spark: SparkSession, prefix: str) -> ScratchFolder:
    """Return a new, empty scratch location under the shared directory."""
    return ScratchFolder(
        spark, f"{get_shared_folder(spark).rstrip('/')}/hoopmart", prefix
    )


class Staging:
    """Manages the staged tables of one job. When used as a context manager, it deletes them on exit."""

    def __init__(self, spark: SparkSession, **parquet_options: str):
        self._folder = create_scratch_folder(spark, "staging")
        self._options = parquet_options
        self._names: dict[DataFrame, str] = {}
        if stack := _cleanup_stack.get():
            stack.push(self)

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *error: object) -> None:
        self._folder.remove()

    def stage(self, rows: DataFrame) -> DataFrame:
        """Eagerly materialize the rows and return a DataFrame that reads from the staged table."""
        return self.stage_measured(rows)[0]

    def stage_measured(self, rows: DataFrame, **metrics: str) -> tuple[DataFrame, dict]:
        """Like ``stage``, but also return aggregate metrics over all rows, computed in the same pass."""
        table_name = uuid4().hex
        observation = Observation()
        metric_exprs = [F.expr(f"{sql} AS {name}") for name, sql in metrics.items()]
        write_new(
            rows.observe(observation, *metric_exprs) if metric_exprs else rows,
            self._folder / table_name,
            **self._options,
        )
        staged_df = self._folder.spark.read.schema(rows.schema).parquet(
            self._folder / table_name
        )
        self._names[staged_df] = table_name
        return staged_df, dict(observation.get) if metric_exprs else {}

    def discard(self, staged_df: DataFrame) -> None:
        """Delete one of this job's staged tables. Call this once nothing will read the table again."""
        self._folder.remove(self._names.pop(staged_df))


def stage(rows: DataFrame) -> DataFrame:
    """Stage rows that a returned DataFrame depends on. Like a checkpoint, the staged table outlives the call."""
    return Staging(rows.sparkSession).stage(rows)


@contextmanager
def released_afterwards() -> Iterator[None]:
    """Delete all tables staged within the block on exit. Consume or save dependent DataFrames before it ends."""
    with ExitStack() as stack:
        stack.callback(_cleanup_stack.reset, _cleanup_stack.set(stack))
        yield
