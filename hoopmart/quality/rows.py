"""Row-level validation rules. None of these checks requires a shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame

from hoopmart.functions.text import all_matching_labels
from hoopmart.ingest.box_scores import ROW_ORDER
from hoopmart.record import (
    COUNT_COLUMNS,
    GAME_ID,
    STAT_LINE_KEY,
    PERCENTAGE_COLUMNS,
    PERSON_ID,
    SHOT_TYPES,
    TEAM_ID,
)
from hoopmart.storage.store import TableStore
from hoopmart.tables import DOCUMENTS, Table

VALID_DOCUMENTS = Table("valid_documents", DOCUMENTS.columns)
INVALID_DOCUMENTS = Table(
    "invalid_documents", {**DOCUMENTS.columns, "missing_paths": "array<string>"}
)

_PLAY_COUNTS = tuple(name for name in COUNT_COLUMNS if name != "minutes_played_seconds")

# Required fields for each section of a document.
REQUIRED_MEMBERS = {
    "team": (TEAM_ID, "team_name", "team_tricode"),
    "player": (PERSON_ID, "display_name"),
    "stats": (*COUNT_COLUMNS, "plus_minus_points"),
}

# Column limits declared by the warehouse schema: maximum lengths in characters and inclusive numeric ranges.
MAX_LENGTHS = {
    GAME_ID: 20,
    "team_city": 100,
    "team_name": 100,
    "team_tricode": 3,
    "team_slug": 100,
    "first_name": 100,
    "family_name": 100,
    "display_name": 200,
    "name_initial": 50,
    "player_slug": 150,
    "position_code": 10,
    "player_status_comment": 255,
    "jersey_number": 10,
}
RANGES = {
    **dict.fromkeys((*_PLAY_COUNTS, "plus_minus_points"), (-32768, 32767)),
    **dict.fromkeys(PERCENTAGE_COLUMNS, (-9.9999, 9.9999)),
}

CONSISTENCY_CHECKS = {
    "points": "points <> 2L * field_goals_made + three_pointers_made + free_throws_made",
    "rebounds": "rebounds_total <> bigint(rebounds_offensive) + rebounds_defensive",
    "shots": " OR ".join(f"{shot}_made > {shot}_attempted" for shot in SHOT_TYPES),
    "negative": f"least({', '.join(COUNT_COLUMNS)}) < 0",
    "idle": f"minutes_played_seconds = 0 AND ({' OR '.join(f'{name} <> 0' for name in _PLAY_COUNTS)})",
}


def split_documents(documents: DataFrame, store: TableStore) -> DataFrame:
    """Write valid and invalid documents to separate tables and return one row per missing required field."""
    null_checks = {name: f"{name} IS NULL" for name in (GAME_ID, *REQUIRED_MEMBERS)}
    for section, fields in REQUIRED_MEMBERS.items():
        null_checks |= {
            f"{section}.{name}": f"{section} IS NOT NULL AND {section}.{name} IS NULL"
            for name in fields
        }
    is_invalid = " OR ".join(null_checks.values())
    with store.change() as txn:
        txn.replace(VALID_DOCUMENTS, documents.filter(f"NOT ({is_invalid})"))
        invalid_df = documents.filter(is_invalid).selectExpr(
            "*", f"{all_matching_labels(null_checks)} AS missing_paths"
        )
        txn.replace(INVALID_DOCUMENTS, invalid_df)
    return store.read(INVALID_DOCUMENTS).selectExpr(
        "doc_id", "explode(missing_paths) AS path", "size(missing_paths) AS violations"
    )


def find_limit_violations(records: DataFrame) -> DataFrame:
    """Return one row per record and column whose value is too long or out of range, with the length or value."""
    checks = [
        (name, "too_long", f"length({name})", 0, limit)
        for name, limit in MAX_LENGTHS.items()
    ]
    checks += [
        (name, "out_of_range", name, low, high) for name, (low, high) in RANGES.items()
    ]
    violation_exprs = ", ".join(
        f"IF({value_expr} < {low} OR {value_expr} > {high}, ('{name}', '{rule}', double({value_expr})), NULL)"
        for name, rule, value_expr, low, high in checks
    )
    return records.selectExpr(
        *ROW_ORDER,
        f"inline(array_compact(array({violation_exprs}))) AS (column_name, rule, measured)",
    )


def find_inconsistencies(facts: DataFrame) -> DataFrame:
    """Return one row per stat line and failed consistency check."""
    invalid_df = facts.filter(
        " OR ".join(f"({condition})" for condition in CONSISTENCY_CHECKS.values())
    )
    return invalid_df.selectExpr(
        *STAT_LINE_KEY, f"explode({all_matching_labels(CONSISTENCY_CHECKS)}) AS rule"
    )
