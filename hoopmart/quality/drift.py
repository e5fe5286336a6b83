"""Detect drift between the star schema and the documents."""

from __future__ import annotations

from pyspark.sql import DataFrame

from hoopmart.functions.text import first_matching_label
from hoopmart.layouts.documents import get_keyed_lines
from hoopmart.operators.frames import aggregate
from hoopmart.operators.ranking import last_per_key
from hoopmart.record import COUNT_COLUMNS, GAME_ID, STAT_LINE_KEY


def reconcile(facts: DataFrame, documents: DataFrame) -> DataFrame:
    """Count the equal, different and unmatched stat lines per game, using the latest document for each key."""
    stats_expr = f"struct({', '.join(COUNT_COLUMNS)})"
    latest_documents = last_per_key(
        get_keyed_lines(documents),
        STAT_LINE_KEY,
        ["doc_id"],
        [f"{stats_expr} AS document"],
    )
    joined_df = facts.selectExpr(*STAT_LINE_KEY, f"{stats_expr} AS fact").join(
        latest_documents, list(STAT_LINE_KEY), "full"
    )
    status_conditions = {
        "not_in_documents": "count(document) = 0",
        "not_in_star": "count(fact) = 0",
        "in_sync": "count_if(fact = document) = count(*)",
    }
    return aggregate(
        joined_df,
        [GAME_ID],
        f"{first_matching_label(status_conditions, default='drifted')} AS status",
        "count_if(fact = document) AS equal_lines",
        "count_if(fact <> document) AS different_lines",
        "count_if(document IS NULL) AS star_only",
        "count_if(fact IS NULL) AS document_only",
        "coalesce(sum(fact.points), 0) - coalesce(sum(document.points), 0) AS points_gap",
    )
