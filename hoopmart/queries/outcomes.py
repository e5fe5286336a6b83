"""Helpers for reporting the merge action that a load applied to each row."""

from __future__ import annotations

from pyspark.sql import DataFrame

from hoopmart.functions.text import first_matching_label
from hoopmart.operators.merge import CREATED_IN, UPDATED_IN
from hoopmart.record import RECORD_FIELDS
from hoopmart.storage.store import TableStore
from hoopmart.tables import FACTS, AUDIT_TIMESTAMP_FIELDS, Table

FACT_VALUES = tuple(
    name for name in FACTS.columns if name not in AUDIT_TIMESTAMP_FIELDS
)
DOCUMENT_VALUES = tuple(name for name in RECORD_FIELDS if name != "minutes_raw")


def with_action(store: TableStore, table: Table) -> DataFrame:
    """Read the table with an ``action`` column: inserted, updated or kept since the store was initialized."""
    action_expr = first_matching_label(
        {
            "inserted": f"{CREATED_IN} IS NOT NULL",
            "updated": f"{UPDATED_IN} IS NOT NULL",
        },
        "kept",
    )
    return (
        store.snapshot()
        .read_with_order(table)
        .selectExpr(*table.columns, f"{action_expr} AS action")
    )
