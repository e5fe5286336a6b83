"""Keyed upserts that follow the merge rules of a ``Table``.

Every merged row stores its load order, as does each column that must not be overwritten by a null. Merging takes the
latest value per key, so it is idempotent and the result does not depend on how the input is split into batches.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoopmart.functions.text import literal
from hoopmart.operators.frames import aggregate, with_columns, union_all
from hoopmart.tables import Table

SOURCE_ORDER = "source_order"
LOAD_ORDER = "load_order"
# The store versions that first and last upserted a row. Both are null for rows the store was initialised with.
CREATED_IN = "created_in"
UPDATED_IN = "updated_in"

_ORDER_TYPE = (
    "struct<epoch: bigint, major: bigint, minor: int, step: bigint, source: string>"
)
# Rows stored without a load order are treated as older than all others.
_MIN_LOAD_ORDER = f"CAST(struct(0, 0, 0, 0, NULL) AS {_ORDER_TYPE})"
_STORED, _ARRIVED = 0, 1


@dataclass(frozen=True)
class IncomingRows:
    """Rows to merge. Some ``keep_first`` columns may be supplied separately to avoid joining wide rows.

    If provided, ``first_values`` has one row per new key, with the key fields as top-level columns.
    """

    rows: DataFrame
    first_values: DataFrame | None = None

    def given(self, table: Table) -> list[str]:
        """Return the ``keep_first`` columns supplied by ``first_values``."""
        return [name for name in table.keep_first if name in self.first_values.columns]

    def joined(self, table: Table) -> DataFrame:
        """Return the rows left-joined to ``first_values``, if provided."""
        if self.first_values is None:
            return self.rows
        join_condition = " AND ".join(
            f"{key_part} = given_{index}" for index, key_part in enumerate(table.key)
        )
        key_exprs = (
            f"{_leaf_field_name(key_part)} AS given_{index}"
            for index, key_part in enumerate(table.key)
        )
        return self.rows.join(
            self.first_values.selectExpr(*key_exprs, *self.given(table)),
            F.expr(join_condition),
            "left",
        )


@dataclass(frozen=True)
class LoadContext:
    """The version being written. Its ``epoch`` is greater than that of every row from another ``source``."""

    version: int
    epoch: int
    source: str | None

    def order(self, position_col: str | None) -> str:
        """Build the load order expression from a row's source position, or from the version if it has none."""
        fields = (
            f"{position_col}.major, {position_col}.minor, {position_col}.step"
            if position_col
            else f"{self.version}, 0, 0"
        )
        return f"CAST(struct({self.epoch}, {fields}, {literal(self.source)}) AS {_ORDER_TYPE})"

    def compared(self, order_col: str) -> str:
        """Build an expression that makes a stored load order comparable with this load.

        Rows from the same source are compared by position only, regardless of what was loaded in between.
        """
        return f"IF({order_col}.source = {literal(self.source)}, {self.order(order_col)}, coalesce({order_col}, {_MIN_LOAD_ORDER}))"


def source_order(major: str, minor: str = "0", step: str = "0L") -> str:
    """Build the column that orders rows within a source, e.g. by line and row, or by time, partition and offset."""
    return (
        f"struct({major} AS major, {minor} AS minor, {step} AS step) AS {SOURCE_ORDER}"
    )


def is_key_only(table: Table) -> bool:
    return set(table.columns) == set(table.key)


def with_merge_metadata(table: Table) -> Table:
    """Add the merge metadata columns to a table definition. Key-only tables need none."""
    if is_key_only(table):
        return table
    version_columns = dict.fromkeys((CREATED_IN, UPDATED_IN), "bigint")
    return replace(
        table,
        columns={
            **table.columns,
            **dict.fromkeys(_order_columns(table), _ORDER_TYPE),
            **version_columns,
        },
    )


def merge(
    table: Table, stored_df: DataFrame | None, updates_df: DataFrame, load: LoadContext
) -> DataFrame:
    """Upsert ``updates_df`` into ``stored_df``. Updates without a ``source_order`` must have unique keys.

    Only stored rows that match an incoming key are aggregated. The rest pass through an anti join, which needs no
    shuffle as long as there are few incoming keys.
    """
    incoming_df = _add_load_metadata(table, updates_df, load)
    if stored_df is None:
        return (
            _merge_by_key(table, [incoming_df], load)
            if SOURCE_ORDER in updates_df.columns or is_key_only(table)
            else incoming_df
        )
    incoming_keys_df = incoming_df.selectExpr(
        *(f"{key_part} AS touched_{index}" for index, key_part in enumerate(table.key))
    )
    join_condition = F.expr(
        " AND ".join(
            f"{key_part} = touched_{index}" for index, key_part in enumerate(table.key)
        )
    )
    merged_df = _merge_by_key(
        table,
        [stored_df.join(incoming_keys_df, join_condition, "left_semi"), incoming_df],
        load,
    )
    return stored_df.join(incoming_keys_df, join_condition, "left_anti").unionByName(
        merged_df
    )


def union_merge_inputs(
    table: Table, stored_df: DataFrame | None, incoming: IncomingRows, load: LoadContext
) -> DataFrame:
    """Union all merge inputs so that a single shuffle can partition them for ``merge_within_partitions``.

    Stored and incoming rows are tagged with a ``layer``. First values have a null layer and are packed into the
    ``given`` struct.
    """
    incoming_df = incoming.rows
    other_dfs = (
        [] if stored_df is None else [stored_df.selectExpr("*", f"{_STORED} AS layer")]
    )
    if incoming.first_values is not None:
        incoming_df = with_columns(
            incoming_df,
            **{
                name: f"CAST(NULL AS {table.columns[name]})"
                for name in incoming.given(table)
            },
        )
        other_dfs.append(
            incoming.first_values.selectExpr(
                *_top_level_key_columns(table), "struct(*) AS given"
            )
        )
    return union_all(
        [
            _add_load_metadata(table, incoming_df, load).selectExpr(
                "*", f"{_ARRIVED} AS layer"
            ),
            *other_dfs,
        ]
    )


def merge_within_partitions(
    table: Table, df: DataFrame, load: LoadContext, within: Sequence[str]
) -> DataFrame:
    """Compute the same result as ``merge`` from ``union_merge_inputs`` output already partitioned by ``within``.

    The ``within`` columns must be determined by the key, and are kept in the output. There is no further shuffle, so
    one task holds all rows for a key.
    """
    supplied_cols = df.select("given.*").columns if "given" in df.columns else []
    key_exprs = [
        (
            f"coalesce({key_part}, given.{_leaf_field_name(key_part)})"
            if supplied_cols and "." in key_part
            else key_part
        )
        for key_part in table.key
    ]
    # As in a join, a stored row with a null in its key never matches an incoming row.
    is_stored_null_key = f"layer <=> {_STORED} AND ({' OR '.join(f'{key_part} IS NULL' for key_part in table.key)})"
    partition_by = ", ".join(dict.fromkeys([*within, *key_exprs, is_stored_null_key]))
    latest_first = f"PARTITION BY {partition_by} ORDER BY {load.compared(LOAD_ORDER)} DESC, layer DESC"
    key_window = f"OVER ({latest_first} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"

    keep_first_cols = [*table.keep_first, CREATED_IN]
    window_exprs = {
        "recency": f"row_number() OVER ({latest_first})",
        "last_layer": f"max(layer) {key_window}",
        "last_update": f"max({UPDATED_IN}) {key_window}",
        "earliest": f"min(IF(layer IS NULL, NULL, struct(layer, {', '.join(keep_first_cols)}))) {key_window}",
    }
    merge_exprs = {LOAD_ORDER: load.compared(LOAD_ORDER), UPDATED_IN: "last_update"}
    for column in keep_first_cols:
        merge_exprs[column] = f"earliest.{column}"
        if column in supplied_cols:
            window_exprs[f"given_{column}"] = f"max(given.{column}) {key_window}"
            merge_exprs[column] = (
                f"IF(earliest.layer = {_STORED}, earliest.{column}, given_{column})"
            )
    for column in table.keep_known:
        non_null_order = (
            f"IF({column} IS NULL, NULL, {load.compared(_order_column_name(column))})"
        )
        window_exprs[f"known_{column}"] = (
            f"max_by({column}, {non_null_order}) {key_window}"
        )
        window_exprs[f"known_{_order_column_name(column)}"] = (
            f"max({non_null_order}) {key_window}"
        )
        merge_exprs |= {
            name: f"known_{name}" for name in (column, _order_column_name(column))
        }

    select_exprs = (
        (
            f"IF(last_layer = {_STORED}, {column}, {merge_exprs[column]}) AS {column}"
            if column in merge_exprs
            else column
        )
        for column in dict.fromkeys([*with_merge_metadata(table).columns, *within])
    )
    return (
        df.selectExpr("*", *(f"{sql} AS {name}" for name, sql in window_exprs.items()))
        .filter(f"layer IS NOT NULL AND (last_layer = {_STORED} OR recency = 1)")
        .selectExpr(*select_exprs)
    )


def _leaf_field_name(key_part: str) -> str:
    return key_part.rpartition(".")[2]


def _top_level_key_columns(table: Table) -> list[str]:
    return [key_part for key_part in table.key if key_part in table.columns]


def _order_column_name(column: str) -> str:
    return f"{LOAD_ORDER}_{column}"


def _order_columns(table: Table) -> list[str]:
    return [LOAD_ORDER, *map(_order_column_name, table.keep_known)]


def _add_load_metadata(table: Table, df: DataFrame, load: LoadContext) -> DataFrame:
    if is_key_only(table):
        return df.selectExpr(*table.columns)
    position_col = SOURCE_ORDER if SOURCE_ORDER in df.columns else None
    order_exprs = (
        f"{load.order(position_col)} AS {name}" for name in _order_columns(table)
    )
    version_exprs = (f"{load.version}L AS {name}" for name in (CREATED_IN, UPDATED_IN))
    return df.selectExpr(*table.columns, *order_exprs, *version_exprs)


def _merge_by_key(
    table: Table, dfs: Sequence[DataFrame], load: LoadContext
) -> DataFrame:
    """Merge the inputs into one row per key. Partial aggregation reduces skewed keys before the shuffle."""
    if is_key_only(table):
        return union_all(dfs).distinct()
    order_exprs = [f"{load.compared(name)} AS {name}" for name in _order_columns(table)]
    combined_df = union_all(
        df.selectExpr(
            *table.columns, *order_exprs, CREATED_IN, UPDATED_IN, f"{index} AS layer"
        )
        for index, df in enumerate(dfs)
    )
    protected_cols = {*table.key, *table.keep_known, *table.keep_first}
    overwrite_cols = [
        column for column in table.columns if column not in protected_cols
    ]
    keep_first_cols = [*table.keep_first, CREATED_IN]

    agg_exprs = [
        f"max({LOAD_ORDER}) AS {LOAD_ORDER}",
        f"max({UPDATED_IN}) AS {UPDATED_IN}",
        f"min(struct(layer, {', '.join(keep_first_cols)})) AS earliest",
    ]
    if overwrite_cols:
        agg_exprs.append(
            f"max_by(struct({', '.join(overwrite_cols)}), {LOAD_ORDER}) AS latest"
        )
    for column in table.keep_known:
        non_null_order = f"IF({column} IS NULL, NULL, {_order_column_name(column)})"
        agg_exprs += [
            f"max_by({column}, {non_null_order}) AS {column}",
            f"max({non_null_order}) AS {_order_column_name(column)}",
        ]

    struct_prefixes = {
        **dict.fromkeys(overwrite_cols, "latest."),
        **dict.fromkeys(keep_first_cols, "earliest."),
    }
    select_exprs = (
        f"{struct_prefixes.get(column, '')}{column} AS {column}"
        for column in with_merge_metadata(table).columns
    )
    return aggregate(combined_df, table.key, *agg_exprs).selectExpr(*select_exprs)
