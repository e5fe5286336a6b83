"""Parquet partitioning for growing tables. A row's partition is derived from its key, so updates never move it."""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoopmart.functions.text import literal
from hoopmart.operators.frames import aggregate
from hoopmart.record import GAME_ID, STAT_LINE_KEY
from hoopmart.tables import GAME_DIGITS, Table

GAMES, KEYS = "games", "keys"
MERGE_TASK_COLUMN = "merge_task"
# Each partition is a directory to create, commit and list. Above this count, the overhead is only justified if each
# partition holds about ROWS_PER_PARTITION rows.
BASE_PARTITION_COUNT = 64
ROWS_PER_PARTITION = 10_000
KEYS_PER_PARTITION = 1 << 16


def choose_key_partition_count(row_count: int) -> int:
    """Return a power of two up to about sqrt(row_count) / 2: 64 for 10,000 to four million rows, 16,384 for a billion.

    The file count therefore grows only with the square root of the table size. Any sizeable load rewrites every file,
    so the count exceeds ``BASE_PARTITION_COUNT`` only if partitions would otherwise exceed ``KEYS_PER_PARTITION``.
    """
    required_partitions = max(
        BASE_PARTITION_COUNT, 1 << (row_count // KEYS_PER_PARTITION).bit_length()
    )
    return min(1 << (math.isqrt(row_count) // 2).bit_length(), required_partitions)


def choose_game_partition_digits(sizes: Mapping[str, int], digits: int) -> int:
    """Return how many trailing game ID digits to drop for the finest partitioning that justifies its overhead.

    ``sizes`` holds the row count of each partition when ``digits`` digits are dropped.
    """
    names, max_partitions = set(sizes), max(
        BASE_PARTITION_COUNT, sum(sizes.values()) // ROWS_PER_PARTITION
    )
    while digits < GAME_DIGITS and len(names) > max_partitions:
        names, digits = {
            name[:-1] if name.isdigit() else name for name in names
        }, digits + 1
    return digits


@dataclass(frozen=True)
class Partitioning:
    """A partition spec: the ``column``, its ``value`` expression, the sort ``order`` per partition, and a skew flag."""

    column: str
    value: str
    order: tuple[str, ...]
    may_be_skewed: bool = False

    @classmethod
    def by_game(cls, table: Table, digits: int) -> Partitioning:
        """Partition by game ID without its last ``digits`` digits, leaving the game type, season and serial prefix.

        This bounds the games per partition regardless of table size. IDs in any other format are hash-partitioned.
        """
        # A merge evaluates this several times per stored row, so the regex only validates and never backtracks.
        prefix_expr = f"left({GAME_ID}, octet_length({GAME_ID}) - {digits})"
        partition_expr = rf"IF({GAME_ID} RLIKE r'\A\d{{10,45}}+\z', {prefix_expr}, 'other' || pmod(xxhash64({GAME_ID}), 256))"
        # Only stat line tables can have many rows per game.
        return cls(
            GAMES,
            partition_expr,
            (GAME_ID,),
            may_be_skewed=len(table.key) == len(STAT_LINE_KEY),
        )

    @classmethod
    def by_key(cls, table: Table, num_partitions: int) -> Partitioning:
        key_expr = ", ".join(
            f"CAST({name} AS {table.columns[name]})" for name in table.key
        )
        return cls(
            KEYS, f"string(pmod(xxhash64({key_expr}), {num_partitions}))", table.key
        )

    def labelled(self, df: DataFrame) -> DataFrame:
        return df.selectExpr("*", f"{self.value} AS {self.column}")

    def names(self, df: DataFrame) -> list[str]:
        """Return the sorted, distinct partition values of the rows."""
        return sorted(row[0] for row in df.selectExpr(self.value).distinct().collect())

    def sizes(self, df: DataFrame) -> dict[str, int]:
        """Return the row count of each partition."""
        return dict(aggregate(df, [self.value], "count(*)").collect())

    def sizes_and_largest_game(self, df: DataFrame) -> tuple[dict[str, int], int]:
        """Return the row counts of each partition and of the largest game, for data partitioned by game."""
        game_counts_df = aggregate(df, [GAME_ID], "count(*) AS size")
        stats = aggregate(
            game_counts_df, [self.value], "sum(size)", "max(size)"
        ).collect()
        return {name: size for name, size, _ in stats}, max(
            (max_size for *_, max_size in stats), default=0
        )

    def pieces(self, scan_df: DataFrame) -> tuple[int, int]:
        """Return the file count and row count that writing the scan without a shuffle would produce."""
        assignments_df = scan_df.selectExpr(
            f"{self.value} AS {self.column}", "spark_partition_id() AS task"
        )
        file_sizes_df = aggregate(
            assignments_df, assignments_df.columns, "count(*) AS size"
        )
        return tuple(
            file_sizes_df.selectExpr("count(*)", "coalesce(sum(size), 0)").first()
        )

    def dealt(self, df: DataFrame, estimated_partitions: int | None) -> DataFrame:
        """Repartition and sort the rows so that each partition is written as one file, or a few if it is large."""
        df, num_cores = (
            self.labelled(df),
            df.sparkSession.sparkContext.defaultParallelism,
        )
        if self.may_be_skewed:
            df = df.hint("rebalance", self.column)
        else:
            df = df.repartition(
                min(estimated_partitions or num_cores, num_cores), self.column
            )
        return df.sortWithinPartitions(self.column, *self.order)

    def in_even_tasks(
        self, df: DataFrame, sizes: Mapping[str, int], rows_per_task: int
    ) -> DataFrame:
        """Add the partition column and repartition by ``MERGE_TASK_COLUMN``, keeping each game in a single task.

        The partition ``sizes`` form consecutive row ranges that are split into equally sized tasks, so each task
        boundary adds only one output file.
        """
        spark = df.sparkSession
        total_rows = sum(sizes.values())
        num_tasks = max(
            math.ceil(total_rows / rows_per_task),
            min(len(sizes), spark.sparkContext.defaultParallelism),
        )
        start_offsets = accumulate(sizes.values(), initial=0)
        values_sql = ", ".join(
            f"({literal(name)}, {next(start_offsets)}L, {size}L)"
            for name, size in sizes.items()
        )
        spans_df = spark.sql(
            f"VALUES {values_sql} AS spans({self.column}, span_start, span_size)"
        )
        task_expr = f"int((span_start + pmod(xxhash64({GAME_ID}), span_size)) div {math.ceil(total_rows / num_tasks)}) AS {MERGE_TASK_COLUMN}"
        joined_df = self.labelled(df).join(F.broadcast(spans_df), self.column, "left")
        return joined_df.selectExpr(
            *df.columns, self.column, task_expr
        ).repartitionById(num_tasks, MERGE_TASK_COLUMN)
