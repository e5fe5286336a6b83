"""The schema of a single-record event, and three parsers for it. All work on both streaming and static DataFrames.

``validate_messages`` is strict, for consumers that store records. ``flat_events`` is permissive, for live
totals. ``parse_envelopes`` leaves the payload unparsed by default, for monitoring.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from hoopmart.functions.dates import parse_utc_timestamp
from hoopmart.functions.json_text import (
    build_simple_object_pattern,
    variant_string_value,
    parse_strict_json,
)
from hoopmart.functions.league import game_team_key
from hoopmart.functions.text import (
    first_matching_label,
    let,
    literal,
    is_full_match,
    is_in,
)
from hoopmart.operators.frames import evaluate_once
from hoopmart.operators.merge import SOURCE_ORDER
from hoopmart.record import (
    BOX_SCORE_FIELDS,
    GAME_ID,
    PERCENTAGE_COLUMNS,
    PERSON_ID,
    RECORD_FIELDS,
    REQUIRED_FIELDS,
    TEAM_ID,
    get_field_types,
)
from hoopmart.streaming.order import PARTITION_COLUMN, with_source_order
from hoopmart.tables import PARTITIONED_EVENTS, ORDERED_EVENTS, Table, build_struct_ddl

EVENT_TYPE = "player_game_record"
SCHEMA_VERSION = "1.0.0"
IS_VALID = "(verdict = 'valid')"

TRACE_FIELDS = {
    "producer_name": "string",
    "producer_run_id": "string",
    "source_file": "string",
    "source_line": "bigint",
}
ENVELOPE_FIELDS = {
    "event_id": "string",
    "event_type": "string",
    "schema_version": "string",
    "partition_key": "string",
    "ingested_at_utc": "string",
    "trace": build_struct_ddl(TRACE_FIELDS),
}
PAYLOAD_FIELDS = {**RECORD_FIELDS, "game_date": "string"}
FLAT_FIELDS = get_field_types(
    GAME_ID,
    TEAM_ID,
    "team_city",
    "team_name",
    "team_tricode",
    PERSON_ID,
    "display_name",
    "season_label",
    "points",
    "assists",
    "rebounds_total",
    "turnovers",
)

DEAD_LETTERS = Table(
    "dead_letters",
    {**PARTITIONED_EVENTS.columns, "event_id": "string", "verdict": "string"},
)

_ORDER_COLUMNS = ("msg_offset", PARTITION_COLUMN, SOURCE_ORDER)
# Fast path: a message in the producer's format has no field name or type errors, so it is parsed only once.
_PRODUCER_JSON_PATTERN = build_simple_object_pattern(
    {**ENVELOPE_FIELDS, "trace": TRACE_FIELDS, "payload": PAYLOAD_FIELDS}
)


def parse_envelopes(
    messages: DataFrame, payload: Mapping[str, str] | None = None
) -> DataFrame:
    """Parse the envelope and the given payload fields, dropping messages that are not a well-formed JSON object."""
    return (
        _parse_messages(messages, payload)
        .filter("event IS NOT NULL")
        .selectExpr(*ORDERED_EVENTS.columns, "event.*")
    )


def flat_events(messages: DataFrame) -> DataFrame:
    """Flatten each object payload into the columns and keys used by the live totals. Mistyped fields become null."""
    # Parsing as string would coerce numbers and objects to text, whereas a variant preserves the JSON type.
    payload = {
        name: "variant" if dtype == "string" else dtype
        for name, dtype in FLAT_FIELDS.items()
    }
    field_exprs = (
        f"{variant_string_value(f'payload.{name}') if dtype == 'variant' else f'payload.{name}'} AS {name}"
        for name, dtype in payload.items()
    )
    flattened = (
        parse_envelopes(messages, payload)
        .filter("payload IS NOT NULL")
        .selectExpr(*_ORDER_COLUMNS, *field_exprs)
    )
    return flattened.selectExpr(
        "*",
        f"{game_team_key(GAME_ID, TEAM_ID)} AS game_team_key",
        f"string({TEAM_ID}) AS team_key",
        f"string({PERSON_ID}) AS player_key",
    )


def validate_messages(messages: DataFrame) -> DataFrame:
    """Parse each payload into a typed record and add a ``verdict``: ``valid`` or the first failed validation rule.

    Only invalid messages keep their ``msg_value``.
    """
    errors_expr = f"IF({is_full_match('msg_value', _PRODUCER_JSON_PATTERN)}, NULL, {_member_faults()})"
    parsed = evaluate_once(
        _parse_messages(messages, PAYLOAD_FIELDS), "faults", errors_expr
    )
    failure_conditions = {
        "bad_json": "event IS NULL",
        "bad_type": f"event.event_type IS DISTINCT FROM {literal(EVENT_TYPE)}",
        "bad_version": f"event.schema_version IS DISTINCT FROM {literal(SCHEMA_VERSION)}",
        "bad_payload": "event.payload IS NULL",
        "bad_date": f"event.payload.game_date IS NOT NULL AND {parse_utc_timestamp('event.payload.game_date')} IS NULL",
        "bad_fields": "faults.of_names",
        "bad_value": " OR ".join(
            [
                *(f"event.payload.{name} IS NULL" for name in REQUIRED_FIELDS),
                "faults.of_types",
            ]
        ),
    }
    record_exprs = {name: f"event.payload.{name}" for name in RECORD_FIELDS}
    record_exprs["game_date"] = (
        f"IF({IS_VALID}, try_cast(left(event.payload.game_date, 10) AS date), NULL)"
    )
    return evaluate_once(
        parsed, "verdict", first_matching_label(failure_conditions, default="valid")
    ).selectExpr(
        *_ORDER_COLUMNS,
        "msg_key",
        f"IF({IS_VALID}, NULL, msg_value) AS msg_value",
        "msg_time",
        "event.event_id",
        "event.trace",
        "verdict",
        *(f"{expr} AS {name}" for name, expr in record_exprs.items()),
    )


def get_valid_records(checked: DataFrame) -> DataFrame:
    """Return the valid records. For duplicate keys, a downstream merge keeps the latest in source order."""
    return checked.filter(IS_VALID)


def dead_letters(checked: DataFrame) -> DataFrame:
    """Return the raw invalid messages, with the rejection reason in ``verdict``."""
    return checked.filter(f"NOT {IS_VALID}").selectExpr(*DEAD_LETTERS.columns)


def _member_faults() -> str:
    """Build a SQL struct that flags missing or unknown payload fields (``of_names``) and type errors (``of_types``).

    The typed payload cannot distinguish missing, null and mistyped fields, so they are also parsed as variants.
    """
    keys_expr = "map_keys(members)"
    string_fields = [
        name for name, dtype in PAYLOAD_FIELDS.items() if dtype == "string"
    ]
    name_errors = [
        f"exists({keys_expr}, name -> NOT {is_in('name', PAYLOAD_FIELDS)})",
        f"size(filter({keys_expr}, name -> {is_in('name', BOX_SCORE_FIELDS)})) < {len(BOX_SCORE_FIELDS)}",
    ]
    type_errors = [
        *(
            f"(event.payload.{name} IS NULL AND NOT is_variant_null(members['{name}']))"
            for name in PERCENTAGE_COLUMNS
        ),
        f"exists(map_entries(members), member -> {is_in('member.key', string_fields)} "
        "AND schema_of_variant(member.value) NOT IN ('STRING', 'VOID'))",
    ]
    errors_expr = f"struct({' OR '.join(name_errors)} AS of_names, {' OR '.join(type_errors)} AS of_types)"
    return let(
        "members",
        "from_json(msg_value, 'payload map<string, variant>').payload",
        errors_expr,
    )


def _parse_messages(
    messages: DataFrame, payload: Mapping[str, str] | None
) -> DataFrame:
    fields = (
        {**ENVELOPE_FIELDS, "payload": build_struct_ddl(payload)}
        if payload
        else ENVELOPE_FIELDS
    )
    return evaluate_once(
        with_source_order(messages),
        "event",
        parse_strict_json("msg_value", build_struct_ddl(fields)),
    )
