"""The document layout: one denormalised row per stat line, with nested ``team``, ``player`` and ``stats`` structs."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from hoopmart.functions.text import literal
from hoopmart.layouts import star
from hoopmart.layouts.view import StarView
from hoopmart.operators.frames import aggregate, union_all
from hoopmart.operators.merge import LOAD_ORDER, SOURCE_ORDER, IncomingRows
from hoopmart.operators.ordered import number_rows
from hoopmart.operators.ranking import last_known, last_per_key
from hoopmart.record import COUNT_COLUMNS, GAME_ID, STAT_LINE_KEY, TEAM_ID
from hoopmart.storage.staging import Staging
from hoopmart.storage.store import Snapshot
from hoopmart.tables import (
    DIM_GAME,
    DOCUMENT_SECTIONS,
    DOCUMENTS,
    FACTS,
    AUDIT_TIMESTAMP_FIELDS,
    Table,
)

TABLES = (DOCUMENTS,)
# High-water mark for doc_id, so that a load does not have to scan all documents for the maximum.
LAST_DOC_ID = Table(
    "last_doc_id", {"sequence": "string", "doc_id": "bigint"}, key=("sequence",)
)


def upserts(
    records: DataFrame, stored: Snapshot, loaded_at: datetime, staging: Staging
) -> dict[Table, DataFrame | IncomingRows]:
    """Build the document upserts. New documents get sequential ids after the current maximum, in first-seen order."""
    existing_ids = stored.read(LAST_DOC_ID if stored.has(LAST_DOC_ID) else DOCUMENTS)
    last_id = existing_ids.selectExpr("coalesce(max(doc_id), 0) AS doc_id")
    keys = aggregate(records, STAT_LINE_KEY, f"min({SOURCE_ORDER}) AS first_seen")
    if stored.has(DOCUMENTS):
        keys = keys.join(
            flatten_documents(stored.near(records).read(DOCUMENTS)),
            list(STAT_LINE_KEY),
            "left_anti",
        )
    numbered = number_rows(
        staging.stage(keys), "number", ["first_seen", *STAT_LINE_KEY], staging=staging
    )
    new_ids = staging.stage(
        numbered.select(
            *STAT_LINE_KEY, (numbered["number"] + last_id.scalar()).alias("doc_id")
        )
    )
    documents = records.selectExpr(
        "*",
        *(
            f"struct({', '.join(fields)}) AS {section}"
            for section, fields in DOCUMENT_SECTIONS.items()
        ),
        *(f"{literal(loaded_at)} AS {name}" for name in AUDIT_TIMESTAMP_FIELDS),
    )
    max_id = union_all([last_id, new_ids]).selectExpr(
        "'documents' AS sequence", "max(doc_id) AS doc_id"
    )
    return {DOCUMENTS: IncomingRows(documents, new_ids), LAST_DOC_ID: max_id}


def flatten_documents(documents: DataFrame) -> DataFrame:
    """Flatten the nested structs into top-level columns that use the record field names."""
    return documents.selectExpr(
        "*", *(f"{section}.*" for section in DOCUMENT_SECTIONS)
    ).drop(*DOCUMENT_SECTIONS)


def get_keyed_lines(documents: DataFrame) -> DataFrame:
    """Flatten the documents and drop rows with a null game, team or person id."""
    return flatten_documents(documents).dropna(subset=list(STAT_LINE_KEY))


def view(stored: Snapshot) -> StarView:
    """Derive facts and dimensions from the stored documents, using the most recently loaded document for each key."""
    return build_star_view(
        stored.read_with_order(DOCUMENTS),
        (LOAD_ORDER, "doc_id"),
        lambda games: view(stored.near(games)),
    )


def build_star_view(
    documents: DataFrame,
    order_by: Sequence[str] = ("doc_id",),
    prune: Callable[[DataFrame], StarView] | None = None,
) -> StarView:
    """Like ``view``, for any documents. Drop those with an incomplete key and keep the last of any duplicates."""
    lines = get_keyed_lines(documents)

    def read(table: Table) -> DataFrame:
        value_columns = [column for column in table.columns if column not in table.key]
        if table is DIM_GAME:
            last_known_exprs = last_known(
                value_columns, f"struct({', '.join(order_by)})"
            )
            return aggregate(star.build_game_rows(lines), table.key, *last_known_exprs)
        df = (
            star.conform_to_fact_schema(lines.fillna(0, list(COUNT_COLUMNS)))
            if table is FACTS
            else star.player_rows(lines)
        )
        return last_per_key(df, table.key, order_by, value_columns)

    return StarView(
        read, prune, last_per_key(lines, [GAME_ID, TEAM_ID], order_by, ["season_label"])
    )
