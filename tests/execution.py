"""Helpers for inspecting Spark jobs and physical plans, and for simulating streaming failures."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from pathlib import Path
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

from hoopmart.tables import Table


def without_broadcasts(spark: SparkSession) -> SparkSession:
    """Return a new session with automatic broadcast joins disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@contextmanager
def started_jobs(spark: SparkSession) -> Iterator[list[int]]:
    """Yield a list that is populated on exit with the IDs of the jobs started inside the block."""
    sc = spark.sparkContext
    job_group = uuid4().hex
    job_ids = []
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield job_ids
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    job_ids += sc.statusTracker().getJobIdsForGroup(job_group)


@dataclass(frozen=True)
class PlanNode:
    """An operator in an executed physical plan."""

    node: JavaObject

    @property
    def name(self) -> str:
        return self.node.getClass().getSimpleName()

    @property
    def text(self) -> str:
        """The metadata of a scan node, including its columns and filters."""
        return self.node.metadata().toString()

    def metric(self, name: str) -> int:
        return self.node.metrics().apply(name).value()

    def find(self, name: str) -> list[PlanNode]:
        """Return all nodes in this subtree, including the root, whose class name contains `name`."""
        if self.name == "AdaptiveSparkPlanExec":
            children = [self.node.executedPlan()]
        elif self.name.endswith("QueryStageExec"):
            children = [self.node.plan()]
        else:
            children = [
                self.node.children().apply(index)
                for index in range(self.node.children().size())
            ]
        return [self] * (name in self.name) + [
            node for child in children for node in PlanNode(child).find(name)
        ]

    def scans(self, table: Table) -> list[PlanNode]:
        scans = self.find("FileSourceScan")
        return [
            scan
            for scan in scans
            if f"/{table.name}" in scan.node.relation().location().inputFiles()[0]
        ]


def get_executed_plan(df: DataFrame) -> PlanNode:
    """Execute a DataFrame and return its final physical plan after adaptive query execution."""
    df.collect()
    return PlanNode(df._jdf.queryExecution().executedPlan())


def remove_last_commit(root: Path, empty_batches: int = 0) -> None:
    """Simulate a crash after a batch is written, but before its checkpoint commit and any trailing empty batches."""
    for log_dir in [*["commits", "offsets"] * empty_batches, "commits"]:
        latest_file = max(
            (root / "checkpoint" / log_dir).glob("[0-9]*"),
            key=lambda path: int(path.name),
        )
        for path in (latest_file, latest_file.with_name(f".{latest_file.name}.crc")):
            path.unlink(missing_ok=True)
