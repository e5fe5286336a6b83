"""Helpers for building DataFrames from SQL expression strings."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from functools import reduce
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

T = TypeVar("T")

# Number of wide rows a task can sort, and of narrow rows it can hash, in about 100 MB of memory.
SORTED_ROWS_PER_TASK = 250_000
HASHED_ROWS_PER_TASK = 1_000_000


def aggregate(rows: DataFrame, keys: Sequence[str], *agg_exprs: str) -> DataFrame:
    """Group by ``keys`` and compute ``agg_exprs``, both given as SQL expressions."""
    return rows.groupBy(*map(F.expr, keys)).agg(*map(F.expr, agg_exprs))


def with_columns(rows: DataFrame, /, **columns: str) -> DataFrame:
    """Add or replace columns."""
    return rows.withColumns({name: F.expr(sql) for name, sql in columns.items()})


def evaluate_once(rows: DataFrame, name: str, expression: str) -> DataFrame:
    """Add an expensive column that is computed once per row, however often later steps use it.

    The optimizer inlines an ordinary column's expression into every filter on it, which would parse a JSON string once
    per predicate. A generator acts as an optimization barrier.
    """
    return rows.selectExpr("*", f"explode_outer(array({expression})) AS {name}")


def with_global_aggregate(rows: DataFrame, name: str, agg_expr: str) -> DataFrame:
    """Add a global aggregate to each row, using a scalar subquery to avoid a single-partition window."""
    return rows.withColumn(name, rows.selectExpr(agg_expr).scalar())


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def left_join_all(
    rows: DataFrame, join_keys: Sequence[str], *right_dfs: DataFrame
) -> DataFrame:
    """Left-join ``rows`` to each of ``right_dfs`` on ``join_keys``."""
    return reduce(
        lambda left, right: left.join(right, list(join_keys), "left"), right_dfs, rows
    )


def join_skewed(
    rows: DataFrame, right_df: DataFrame, join_key: str, how: str = "inner"
) -> DataFrame:
    """Join potentially skewed rows to a DataFrame that was just grouped or joined on the same key.

    Adaptive query execution splits a skewed partition only if both sides come directly from a shuffle, and Spark would
    not reshuffle ``right_df``. Passing it through a generator hides its partitioning from the planner.
    """
    return rows.join(
        right_df.selectExpr("inline_outer(array(struct(*)))"), join_key, how
    )


def join_dimension(rows: DataFrame, dimension: DataFrame, join_key: str) -> DataFrame:
    """Left-join stored rows to a stored dimension table. The inputs are counted eagerly.

    Use a shuffle hash join if sorting the rows would spill to disk and each dimension partition fits in memory.
    """
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    if (
        rows.count() > num_partitions * SORTED_ROWS_PER_TASK
        and dimension.count() <= num_partitions * HASHED_ROWS_PER_TASK
    ):
        dimension = dimension.hint("shuffle_hash")
    return rows.join(dimension, join_key, "left")


def is_underpartitioned(scan: DataFrame) -> bool:
    """Return whether a scan has fewer partitions than the cluster has cores."""
    return (
        scan.rdd.getNumPartitions() < scan.sparkSession.sparkContext.defaultParallelism
    )


def repartition_across_cores(rows: DataFrame, unique_column: str) -> DataFrame:
    """Repartition across all cores, so that parsing a few highly compressed files does not leave most cores idle."""
    return rows.repartition(
        rows.sparkSession.sparkContext.defaultParallelism, unique_column
    )


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently; once all finish, return their results or raise the first error."""
    actions = list(actions)
    if len(actions) <= 1:
        return [action() for action in actions]
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]
