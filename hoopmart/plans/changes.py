"""Change data capture between two versions of a table, for keeping downstream copies in sync."""

from __future__ import annotations

from pyspark.sql import DataFrame

from hoopmart.functions.text import all_matching_labels, first_matching_label
from hoopmart.storage.store import Snapshot
from hoopmart.tables import AUDIT_TIMESTAMP_FIELDS, Table


def changes_between(
    old_snapshot: Snapshot, new_snapshot: Snapshot, table: Table
) -> DataFrame:
    """Return the ``inserted``, ``updated`` and ``deleted`` rows, with ``changed_columns`` for updates.

    Deleted rows have their last values; all others have their new values. Reloading identical values is not a change.
    Only partitions written between the snapshots are compared, so the cost scales with the loads, not the table size.
    """
    changed_partitions = new_snapshot.changed_since(old_snapshot, table)
    columns = [name for name in table.columns if name not in AUDIT_TIMESTAMP_FIELDS]
    key_expr = f"struct({', '.join(table.key)}) AS key"
    row_expr = f"struct({', '.join(columns)})"
    old_df = old_snapshot.read(table, changed_partitions).selectExpr(
        key_expr, f"{row_expr} AS old"
    )
    new_df = new_snapshot.read(table, changed_partitions).selectExpr(
        key_expr, f"{row_expr} AS new"
    )
    change_type_expr = first_matching_label(
        {"inserted": "old IS NULL", "deleted": "new IS NULL"}, default="updated"
    )
    changed_columns_expr = all_matching_labels(
        {
            name: f"change = 'updated' AND NOT old.{name} <=> new.{name}"
            for name in sorted(columns)
        }
    )
    return (
        old_df.join(new_df, "key", "full")
        .filter("NOT old <=> new")
        .selectExpr("*", "coalesce(new, old) AS shown", f"{change_type_expr} AS change")
        .selectExpr("shown.*", "change", f"{changed_columns_expr} AS changed_columns")
    )
