"""Test that the nightly run avoids redundant work. The malformed messages are synthetic."""

import json

from hoopmart.ingest import records
from hoopmart.plans.discovery import ScanConfig
from hoopmart.plans.nightly import run_nightly
from hoopmart.record import RECORD_FIELDS
from hoopmart.sources.topics import FolderTopic
from hoopmart.streaming import events
from hoopmart.warehouse import Warehouse
from tests.builders import (
    GAME,
    entry,
    event,
    make_box_score_line,
    make_schedule_entry,
    messages,
    make_payload,
    make_raw_input,
    rows,
)


def in_producer_order(record: dict) -> str:
    envelope = {
        **dict.fromkeys(events.ENVELOPE_FIELDS),
        "trace": dict.fromkeys(events.TRACE_FIELDS),
    }
    return json.dumps({**envelope, **json.loads(event(record))})


def test_nightly_run_groups_only_required_listings_and_parses_events_once(
    spark, monkeypatch, tmp_path
):
    def spy_complete(lines, listings):
        grouped_game_ids.extend(rows(listings, "game_id"))
        return original_complete(lines, listings)

    grouped_game_ids = []
    original_complete = records.complete
    fail_on_reparse_sql = (
        f"IF(msg_value IS NULL, {events._member_faults()}, raise_error('parsed twice'))"
    )
    monkeypatch.setattr(records, "complete", spy_complete)
    monkeypatch.setattr(events, "_member_faults", lambda: fail_on_reparse_sql)
    schedule = [make_schedule_entry(f"00224{game:05d}") for game in range(100)]
    box_score = make_box_score_line(
        entry(points=7, comment='a "sore" knée', fieldGoalsPercentage=0.5)
    )
    raw_input = make_raw_input(spark, box_score, schedule=schedule)
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    run_nightly(
        raw_input, warehouse, FolderTopic(spark, str(tmp_path / "topic")), ScanConfig()
    )
    assert grouped_game_ids == [GAME]
    assert rows(warehouse.view().facts_with_season(), "points", "season_label") == [
        (7, "2024-25")
    ]


def test_single_and_double_parsing_give_same_validation_results(spark):
    values = [
        None,
        1,
        -0.0,
        1.5,
        1e-9,
        2**31,
        2**63,
        True,
        [],
        {},
        "",
        "1",
        "NaN",
        '", "points": "',
        "\\" * 20_001,
    ]
    payloads = [
        {**make_payload(), name: value} for name in RECORD_FIELDS for value in values
    ]
    payloads += [
        {name: value for name, value in make_payload().items() if name != missing}
        for missing in RECORD_FIELDS
    ]
    valid = in_producer_order(make_payload())
    texts = [
        *map(in_producer_order, payloads),
        in_producer_order(make_payload(extra=1)),
        valid,
        valid[:-1],
        valid + "}",
    ]
    texts += [
        valid.replace('"points": 0', fragment)
        for fragment in ('"points": 007', '"points": 0, "points": "0"')
    ]

    def get_verdicts(padding):
        validated_df = events.validate_messages(
            messages(
                spark, {offset: padding + text for offset, text in enumerate(texts)}
            )
        )
        return rows(validated_df, "msg_offset", "verdict")

    # Producers never emit leading whitespace, so padding forces a second parse of every message.
    padded_verdicts = get_verdicts(" ")
    assert get_verdicts("") == padded_verdicts
    assert {verdict for _, verdict in padded_verdicts} == {
        "valid",
        "bad_json",
        "bad_date",
        "bad_fields",
        "bad_value",
    }
