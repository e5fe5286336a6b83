import json
from datetime import date

import pytest

from hoopmart.ingest.records import RawInput
from hoopmart.layouts import documents
from hoopmart.layouts import star as star_layout
from hoopmart.plans.backfill import backfill_seasons
from hoopmart.quality.producers import audit_runs
from hoopmart.record import GAME_FIELDS, RECORD_FIELDS
from hoopmart.sources.dataset import Dataset
from hoopmart.sources.topics import FolderTopic, open_topic
from hoopmart.streaming import events
from hoopmart.streaming.consumer import Consumer, Counters
from hoopmart.streaming.jobs import TriggerConfig
from hoopmart.streaming.producer import Producer
from hoopmart.streaming.routing import Deduplicator, Flattener, Validator
from hoopmart.tables import DIM_GAME
from hoopmart.warehouse import ALL_LAYOUTS, DOCUMENT, STAR, Warehouse
from tests.builders import (
    GAME,
    OTHER_GAME,
    append_topic_file,
    entry,
    event,
    make_box_score_line,
    messages,
    make_payload,
    make_raw_input,
    rows,
    season_files,
)


@pytest.fixture
def topic(spark, tmp_path):
    return FolderTopic(spark, str(tmp_path / "topic"))


def drop_fields(record, *field_names):
    return {name: value for name, value in record.items() if name not in field_names}


def test_validate_messages_assigns_expected_verdicts(spark):
    # Synthetic events; the invalid ones are intentionally malformed.
    events_by_verdict = {
        "valid": [
            event(),
            event(
                drop_fields(make_payload(), *GAME_FIELDS, "source_row_hash"),
                event_id=None,
                trace="none",
                extra=1,
            ),
            event(
                dict(
                    reversed(
                        make_payload(
                            plus_minus_points=3, game_date="2025-01-05T23:59:59Z"
                        ).items()
                    )
                )
            ),
        ],
        "bad_json": [
            *(None, "", "[]", "null", event()[:-1], event() + "}", f"[{event()}]"),
            event() + '],"closed":true} junk',
        ],
        "bad_type": [
            "{}",
            event(event_type="PLAYER_GAME_RECORD", schema_version="2"),
            event(event_type=None),
        ],
        "bad_version": [event(schema_version="1.0.0 ", payload=None)],
        "bad_payload": [
            event(payload=None),
            event(payload=[]),
            event(payload=""),
            event(payload=json.dumps(make_payload())),
        ],
        "bad_date": [
            event(make_payload(game_date=game_date, extra=1))
            for game_date in ("2025-01-05", "2025-02-30T00:00:00Z", "", 5)
        ],
        "bad_fields": [
            event({}),
            event(make_payload(extra=None)),
            event(make_payload(Points=1)),
            event(drop_fields(make_payload(), "minutes_raw")),
        ],
        "bad_value": [
            *(
                event(make_payload(points=points))
                for points in (None, "5", 5.0, 2**31, True, [5])
            ),
            *(event(make_payload(jersey_number=number)) for number in (7, False, {})),
            *(
                event(make_payload(field_goals_percentage=percentage))
                for percentage in ("0.5", "NaN", "")
            ),
            event(make_payload(team=2**63)),
            event(make_payload(game=22400001)),
            event(make_payload(team_name=None)),
        ],
    }
    expected = [
        (verdict, value)
        for verdict, values in events_by_verdict.items()
        for value in values
    ]
    validated_df = events.validate_messages(
        messages(spark, {offset: value for offset, (_, value) in enumerate(expected)})
    )
    assert [
        (verdict, expected[offset][1])
        for offset, verdict in rows(validated_df, "msg_offset", "verdict")
    ] == expected


def test_flat_events_extracts_valid_fields(spark):
    values = {
        1: event(
            make_payload(points="5", assists=2, team_name=7, team_city=" Avon"),
            event_type="other",
        ),
        2: event({"source_team_id": 10, "unknown": 1}),
        3: event(payload=[]),
        4: event()[:-1],
    }
    columns = (
        "msg_offset",
        "points",
        "assists",
        "team_name",
        "team_city",
        "game_team_key",
        "team_key",
        "player_key",
    )
    assert rows(events.flat_events(messages(spark, values)), *columns) == [
        (1, None, 2, None, " Avon", f"{GAME}:10", "10", "1"),
        (2, None, None, None, None, None, "10", None),
    ]


def test_resumed_producer_sends_each_record_once_and_unchanged(
    spark, data_root, topic, small_windows
):
    dataset = Dataset(spark, str(data_root / "sf0.001"))
    with RawInput(dataset.lines(), dataset.season_files()).parsed() as parsed:
        first_run = Producer(topic).publish(parsed, limit=30)
        second_run = Producer(topic).publish(parsed, first_run.last_event_number)
        out_of_range_run = Producer(topic).publish(
            parsed, second_run.last_event_number + 5
        )
        records = [
            record[2:]
            for record in rows(parsed.records, "line_id", "row_key", *RECORD_FIELDS)
        ]
        for invalid_kwargs in ({"start_event": -1}, {"limit": -1}):
            with pytest.raises(ValueError, match="negative"):
                Producer(topic).publish(parsed, **invalid_kwargs)

    assert (first_run.sent, second_run.last_event_number, out_of_range_run.sent) == (
        30,
        len(records),
        0,
    )
    received_rows = rows(
        events.validate_messages(topic.read()),
        "msg_offset",
        "trace.source_line",
        "verdict",
        *RECORD_FIELDS,
    )
    assert received_rows == [
        (offset, offset + 1, "valid", *record) for offset, record in enumerate(records)
    ]
    assert rows(
        audit_runs(topic.read()),
        "first_line",
        "producer_run_id",
        "distinct_events",
        "missing_lines",
    ) == [
        (1, first_run.run_id, 30, 0),
        (31, second_run.run_id, second_run.sent, 0),
    ]


def test_audit_counts_duplicates_and_gaps(spark):
    def make_traced_event(source_line, event_id, **envelope):
        return event(
            event_id=event_id,
            trace={"producer_run_id": "run", "source_line": source_line},
            **envelope,
        )

    values = [
        make_traced_event(2, "a"),
        make_traced_event(2, "a"),
        make_traced_event(6, None, schema_version="0"),
        make_traced_event("9", "c"),
        event(),
    ]
    audit_df = audit_runs(messages(spark, dict(enumerate(values))))
    assert rows(audit_df.drop("first_arrival", "last_arrival")) == [
        ("run", 4, 2, 1, 1, 2, 6, 3)
    ]


def test_validator_and_flattener_resume_without_duplicates(topic, tmp_path):
    for batch in (
        {1: event(make_payload(points=3)), 2: "{"},
        {3: event(make_payload(points=4), schema_version="0")},
    ):
        append_topic_file(topic, batch)
        validator = Validator(topic, str(tmp_path / "validated")).run()
        flattener = Flattener(topic, str(tmp_path / "flat")).run()
    assert rows(validator.records(), "msg_offset", "points") == [(1, 3)]
    assert rows(validator.dead_letters(), "msg_offset", "verdict", "msg_value") == [
        (2, "bad_json", "{"),
        (3, "bad_version", batch[3]),
    ]
    assert rows(flattener.result(), "msg_offset", "points") == [(1, 3), (3, 4)]


def test_producer_rerun_sends_remaining_records_and_rejects_different_input(
    spark, topic
):
    producer = Producer(topic, run_id="r")
    with make_raw_input(
        spark, make_box_score_line(*map(entry, range(5)))
    ).parsed() as parsed:
        for limit, expected_sent in ((2, 2), (None, 5), (None, 5)):
            assert (
                producer.publish(parsed, limit=limit).sent
                == topic.read().count()
                == expected_sent
            )
    assert rows(events.parse_envelopes(topic.read()), "trace.source_line") == [
        1,
        2,
        3,
        4,
        5,
    ]
    with make_raw_input(
        spark, make_box_score_line(entry(points=1))
    ).parsed() as other_input, pytest.raises(ValueError, match="other input"):
        producer.publish(other_input)


def test_deduplicator_keeps_lowest_offset_per_event_and_preserves_offsets(
    spark, topic, tmp_path
):
    stale_event = event(make_payload(points=1), event_id="old")
    correction_event = event(make_payload(points=2), event_id="new")
    other_event = event(make_payload(2), event_id="a")
    event_without_id = event(make_payload(2), event_id=None)
    first_batch = {
        11: f"{other_event} ",
        10: other_event,
        12: event_without_id,
        14: "{",
        20: correction_event,
        25: f"{stale_event} ",
    }
    second_batch = {
        21: event_without_id,
        22: event(make_payload(2), event_id="A"),
        23: other_event,
        7: stale_event,
    }
    for batch in (first_batch, second_batch):
        append_topic_file(topic, batch)
        job = Deduplicator(topic, str(tmp_path / "job")).run()
    expected = [(7, "old"), (10, "a"), (12, None), (20, "new"), (21, None), (22, "A")]
    assert rows(job.result(), "msg_offset", "event_id") == expected
    assert rows(job.output.read(), "msg_offset", "msg_value") == [
        (offset, (first_batch | second_batch)[offset]) for offset, _ in expected
    ]

    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    consumer = Consumer(
        open_topic(spark, f"kept:{job.output.path}"), warehouse, STAR
    ).run()
    assert (
        consumer.counters()[STAR].consumed,
        rows(warehouse.view().facts, "points"),
    ) == (6, [0, 2])


def test_upsert_keeps_highest_offset_despite_backfill_between_batches(
    spark, topic, tmp_path
):
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    initial_payloads = [
        make_payload(points=9, season_label=""),
        make_payload(2, game_date="2025-01-01T00:00:00Z"),
        make_payload(game=OTHER_GAME),
    ]
    append_topic_file(
        topic, dict(zip((9, 1, 2), map(event, initial_payloads), strict=True))
    )
    Consumer(topic, warehouse, STAR).run()
    backfill_seasons(season_files(spark), warehouse)
    previous_snapshot = warehouse.store(STAR).snapshot()
    append_topic_file(
        topic,
        {
            5: event(
                make_payload(
                    points=5, game_date="2025-01-05T00:00:00Z", home_away="home"
                )
            )
        },
    )
    assert Consumer(topic, warehouse, STAR).run().counters() == {
        STAR: Counters(4, 4, 0, 0, 2)
    }

    season_view = warehouse.view().of_season("2024-25")
    assert rows(season_view.facts, "source_person_id", "points") == [(1, 9), (2, 0)]
    assert rows(season_view.games, "game_date", "home_team_id") == [
        (date(2025, 1, 5), 10)
    ]
    assert rows(
        warehouse.store(STAR).snapshot().loaded_since(previous_snapshot, DIM_GAME),
        "source_game_id",
    ) == [GAME]


def test_consumer_resumes_partially_flushed_file_without_data_loss(
    spark, topic, tmp_path, monkeypatch
):
    original_upserts = star_layout.upserts

    def fail_on_second_flush(records, snapshot, *args):
        if snapshot.version.number:
            raise OSError("stopped")
        return original_upserts(records, snapshot, *args)

    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    append_topic_file(
        topic,
        {10 * i: event(make_payload(i % 4, points=i)) for i in range(8, 0, -1)}
        | {45: "{"},
    )
    failing_consumer = Consumer(
        topic, warehouse, STAR, TriggerConfig(batch_size=2), keep_receipts=True
    )
    with monkeypatch.context() as patch, pytest.raises(Exception, match="stopped"):
        patch.setattr(star_layout, "upserts", fail_on_second_flush)
        failing_consumer.run()
    assert failing_consumer.counters() == {
        STAR: Counters(consumed=2, loaded=2, failed=2, flushes=1)
    }

    resumed_consumer = Consumer(
        topic, warehouse, STAR, TriggerConfig(batch_size=4), keep_receipts=True
    ).run()
    assert resumed_consumer.counters() == {
        STAR: Counters(consumed=9, loaded=8, invalid=1, flushes=3)
    }
    assert rows(warehouse.view().facts, "points") == [5, 6, 7, 8]
    assert rows(resumed_consumer.receipts(), "messages") == [9]


def test_backlog_is_processed_in_byte_limited_batches(topic, tmp_path):
    for offset in range(3):
        append_topic_file(topic, {offset: event()})
    query = Flattener(
        topic, str(tmp_path / "job"), TriggerConfig(batch_bytes=1)
    ).start()
    query.awaitTermination()
    assert [progress.numInputRows for progress in query.recentProgress] == [1, 1, 1]


def test_failed_layout_recovers_without_duplicates_in_other_layouts(
    spark, topic, tmp_path, monkeypatch
):
    def fail(*args):
        raise OSError("document store is down")

    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    append_topic_file(
        topic,
        {
            1: event(make_payload(points=3)),
            2: None,
            3: event(make_payload(2, points=4)),
        },
    )
    failing_consumer = Consumer(topic, warehouse)
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="document store is down"
    ):
        patch.setattr(documents, "upserts", fail)
        failing_consumer.run()
    assert failing_consumer.counters()[DOCUMENT] == Counters(failed=2)

    resumed_consumer = Consumer(topic, warehouse).run()
    assert resumed_consumer.counters() == dict.fromkeys(
        ALL_LAYOUTS, Counters(consumed=3, loaded=2, invalid=1, flushes=1)
    )
    assert rows(warehouse.holdings(), "stat_lines", "total_points") == [(2, 7)] * 3
    assert rows(resumed_consumer.dead_letters(), "msg_offset", "verdict") == [
        (2, "bad_json")
    ]


def test_consumer_reads_new_messages_from_initially_empty_topic(spark, topic, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    query = Consumer(
        topic, warehouse, DOCUMENT, TriggerConfig(flush_interval=0.1, drain=False)
    ).start()
    try:
        for points in (3, 8):
            append_topic_file(topic, {points: event(make_payload(points=points))})
            query.processAllAvailable()
            assert rows(warehouse.view(DOCUMENT).facts, "points") == [points]
    finally:
        query.stop()
