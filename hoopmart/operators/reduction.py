"""Runtime filters that reduce a large table to the rows a smaller one can match, in the plan and before any shuffle."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoopmart.functions.text import is_in
from hoopmart.operators.frames import aggregate

# Maximum 64-bit cells per Bloom filter: 16 MB including cell indices, and sparse for up to about ten million keys.
MAX_CELLS = 1 << 20


def prune_partitions(
    scan_df: DataFrame,
    partition_col: str,
    filter_df: DataFrame,
    existing_partitions: Collection[str],
) -> DataFrame:
    """Restrict a scan to the partitions whose ``partition_col`` value appears in ``filter_df``.

    This uses dynamic partition pruning, so building the query triggers no job. The broadcast holds at most the names
    in ``existing_partitions``.
    """
    partitions_df = (
        filter_df.select(partition_col)
        .filter(is_in(partition_col, sorted(existing_partitions)))
        .distinct()
    )
    return scan_df.join(F.broadcast(partitions_df), partition_col, "left_semi")


def bloom_semi_join(
    left_df: DataFrame, right_df: DataFrame, key_expr: str
) -> DataFrame:
    """Return the left rows that may match on ``key_expr``. An exact join must follow to remove false positives.

    The right side's keys are broadcast as a Bloom filter of at most ``MAX_CELLS`` rows, regardless of the key count.
    """
    return _join_bloom_filter(left_df, right_df, key_expr, "left_semi")


def bloom_anti_join(
    left_df: DataFrame, right_df: DataFrame, key_expr: str
) -> DataFrame:
    """Return exactly the rows that ``bloom_semi_join`` filters out."""
    return _join_bloom_filter(left_df, right_df, key_expr, "left_anti")


def _join_bloom_filter(
    left_df: DataFrame, right_df: DataFrame, key_expr: str, how: str
) -> DataFrame:
    key_hash = f"xxhash64({key_expr})"
    cell_index = f"({key_hash} & {MAX_CELLS - 1})"
    bitmask = " | ".join(
        f"shiftleft(1L, int(shiftrightunsigned({key_hash}, {shift}) & 63))"
        for shift in (40, 46, 52, 58)
    )
    bloom_df = aggregate(
        right_df, [f"{cell_index} AS filter_cell"], f"bit_or({bitmask}) AS filter_bits"
    )
    return left_df.join(
        F.broadcast(bloom_df),
        F.expr(f"{cell_index} = filter_cell AND (~filter_bits & ({bitmask})) = 0"),
        how,
    )
