"""Row numbers, running totals and lagged values over ordered groups of any size.

A window function sends each group to a single task, so ``OrderedGroups`` first counts the largest group. If it is too
large, the rows are range-partitioned into consecutive blocks. Windows then run per block, and the carry-over from
earlier blocks is computed from one summary row per block.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from hoopmart.operators.frames import aggregate, with_columns
from hoopmart.storage.staging import Staging

# Maximum rows per window partition, unless this size would require more than MAX_BLOCKS blocks.
MAX_WINDOW_ROWS = 250_000
MAX_BLOCKS = 100_000

_BLOCK = "order_block"


@dataclass(frozen=True)
class OrderedGroups:
    """Grouped rows, ordered by columns that are unique within each group. Create with ``OrderedGroups.of``."""

    blocks: DataFrame
    group: tuple[str, ...]
    order: tuple[str, ...]
    is_split: bool

    @classmethod
    def of(
        cls,
        df: DataFrame,
        group_by: Sequence[str],
        order_by: Sequence[str],
        staging: Staging | None = None,
    ) -> OrderedGroups:
        """Eagerly compute group sizes and split the groups if needed. An empty ``group_by`` means a single group."""
        group_sizes_df = aggregate(df, group_by, "count(*) AS size")
        max_group_size, total_rows = group_sizes_df.selectExpr(
            "coalesce(max(size), 0)", "sum(size)"
        ).first()
        if max_group_size <= MAX_WINDOW_ROWS:
            return cls(
                df.selectExpr("*", f"0 AS {_BLOCK}"),
                tuple(group_by),
                tuple(order_by),
                is_split=False,
            )
        partitioned_df = df.repartitionByRange(
            min(math.ceil(total_rows / MAX_WINDOW_ROWS), MAX_BLOCKS),
            *group_by,
            *order_by,
        )
        # Range boundaries are sampled, so stage the blocks to keep them stable across reads.
        staging = staging or Staging(df.sparkSession)
        blocks_df = staging.stage(
            partitioned_df.selectExpr("*", f"spark_partition_id() AS {_BLOCK}")
        )
        return cls(blocks_df, tuple(group_by), tuple(order_by), is_split=True)

    @property
    def rows(self) -> DataFrame:
        return self.blocks.drop(_BLOCK)

    def running_totals(self, **exprs: str) -> OrderedGroups:
        """Add the per-group running sum of each named non-null expression, including the current row."""
        return self._running("sum", "{own} + coalesce({inherited}, 0)", exprs)

    def running_maxima(self, **exprs: str) -> OrderedGroups:
        """Add the per-group running maximum of each named expression, including the current row."""
        return self._running("max", "greatest({own}, {inherited})", exprs)

    def preceding(self, output_col: str, expr: str, max_lag: int) -> OrderedGroups:
        """Add an array of the non-null ``expr`` for up to ``max_lag`` preceding rows, nearest first."""
        lags = ", ".join(
            f"lag({expr}, {offset}) OVER {self._within_block()}"
            for offset in range(1, max_lag + 1)
        )
        blocks_df = with_columns(
            with_columns(self.blocks, **{output_col: f"array({lags})"}),
            **{output_col: f"array_compact({output_col})"},
        )
        if self.is_split:
            tail_expr = f"max_by(concat(array({expr}), {output_col}), struct({', '.join(self.order)})) AS tail"
            carry_exprs = {
                output_col: f"flatten(reverse(collect_list(tail) OVER {self._across_blocks(max_lag)}))"
            }
            combine_template = f"slice(concat({{own}}, {{inherited}}), 1, {max_lag})"
            blocks_df = self._inherit(
                blocks_df,
                aggregate(blocks_df, self._block_key, tail_expr),
                carry_exprs,
                combine_template,
            )
        return replace(self, blocks=blocks_df)

    @property
    def _block_key(self) -> list[str]:
        return [*self.group, _BLOCK]

    def _running(
        self, agg_func: str, combine_template: str, exprs: dict[str, str]
    ) -> OrderedGroups:
        running_window = self._within_block("ROWS UNBOUNDED PRECEDING")
        blocks_df = with_columns(
            self.blocks,
            **{
                name: f"{agg_func}({sql}) OVER {running_window}"
                for name, sql in exprs.items()
            },
        )
        if self.is_split:
            agg_exprs = (f"{agg_func}({sql}) AS {name}" for name, sql in exprs.items())
            carry_exprs = {
                name: f"{agg_func}({name}) OVER {self._across_blocks('UNBOUNDED')}"
                for name in exprs
            }
            blocks_df = self._inherit(
                blocks_df,
                aggregate(self.blocks, self._block_key, *agg_exprs),
                carry_exprs,
                combine_template,
            )
        return replace(self, blocks=blocks_df)

    def _within_block(self, frame: str = "") -> str:
        return f"(PARTITION BY {', '.join(self._block_key)} ORDER BY {', '.join(self.order)} {frame})"

    def _across_blocks(self, lookback: int | str) -> str:
        partition_clause = f"PARTITION BY {', '.join(self.group)}" if self.group else ""
        return f"({partition_clause} ORDER BY {_BLOCK} ROWS BETWEEN {lookback} PRECEDING AND 1 PRECEDING)"

    def _inherit(
        self,
        blocks_df: DataFrame,
        summaries_df: DataFrame,
        carry_exprs: dict[str, str],
        combine_template: str,
    ) -> DataFrame:
        """Combine each row's values with the carry-over from earlier blocks. A struct key makes the join null-safe."""
        key_expr = f"struct({', '.join(self._block_key)}) AS block_key"
        carry_df = summaries_df.selectExpr(
            key_expr, *(f"{sql} AS {name}_carry" for name, sql in carry_exprs.items())
        )
        combined_exprs = {
            name: combine_template.format(own=name, inherited=f"{name}_carry")
            for name in carry_exprs
        }
        return with_columns(
            blocks_df.selectExpr("*", key_expr).join(carry_df, "block_key"),
            **combined_exprs,
        ).drop(*carry_df.columns)


def number_rows(
    df: DataFrame,
    output_col: str,
    order_by: Sequence[str],
    group_by: Sequence[str] = (),
    staging: Staging | None = None,
) -> DataFrame:
    """Number each group's rows consecutively from 1. The input is read more than once, so stage it if expensive."""
    return (
        OrderedGroups.of(df, group_by, order_by, staging)
        .running_totals(**{output_col: "1"})
        .rows
    )
