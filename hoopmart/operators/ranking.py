"""Per-group row selection. Each task reduces its rows before the shuffle, so groups can be of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from hoopmart.operators.frames import aggregate


def row_number(group_by: Sequence[str], order_by: Sequence[str]) -> str:
    """Build a 1-based row number expression for groups of bounded size. Use ``OrderedGroups`` for unbounded ones."""
    return f"row_number() OVER (PARTITION BY {', '.join(group_by)} ORDER BY {', '.join(order_by)})"


def top_k(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    k: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``k`` rows of each group, numbered from 1 in ``rank_col``."""
    return df.selectExpr("*", f"{row_number(group_by, order_by)} AS {rank_col}").filter(
        f"{rank_col} <= {k}"
    )


def first_per_key(
    df: DataFrame,
    key_cols: Sequence[str],
    order_by: Sequence[str],
    value_cols: Sequence[str],
) -> DataFrame:
    """Return the key and value columns of the first row for each key."""
    return _select_per_key("min_by", df, key_cols, order_by, value_cols)


def last_per_key(
    df: DataFrame,
    key_cols: Sequence[str],
    order_by: Sequence[str],
    value_cols: Sequence[str],
) -> DataFrame:
    """Return the key and value columns of the last row for each key."""
    return _select_per_key("max_by", df, key_cols, order_by, value_cols)


def last_known(columns: Sequence[str], order_by: str) -> list[str]:
    """Build aggregate expressions for the last non-null value of each column."""
    return [
        f"max_by({name}, IF({name} IS NULL, NULL, {order_by})) AS {name}"
        for name in columns
    ]


def _select_per_key(
    agg_func: str,
    df: DataFrame,
    key_cols: Sequence[str],
    order_by: Sequence[str],
    value_cols: Sequence[str],
) -> DataFrame:
    selected_df = aggregate(
        df,
        key_cols,
        f"{agg_func}(struct({', '.join(value_cols)}), struct({', '.join(order_by)})) AS picked",
    )
    return selected_df.selectExpr(*key_cols, "picked.*")
