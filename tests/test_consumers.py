"""Tests for multi-partition topics and consumer stop conditions."""

import random
import time
from dataclasses import astuple
from datetime import timedelta
from itertools import accumulate

import pytest

from hoopmart.operators.ordered import OrderedGroups, number_rows
from hoopmart.queries.events import lines_from_stream
from hoopmart.sources.dataset import Dataset
from hoopmart.sources.replay import replay
from hoopmart.sources.topics import FolderTopic, StreamSource
from hoopmart.storage.deliveries import CommitLog
from hoopmart.streaming import producer, totals
from hoopmart.streaming.consumer import Consumer, Counters, RunReport
from hoopmart.streaming.corrections import CorrectedTotals
from hoopmart.streaming.jobs import TriggerConfig
from hoopmart.streaming.routing import Deduplicator, Sequencer
from hoopmart.tables import AUDIT_TIMESTAMP_FIELDS, PARTITIONED_EVENTS
from hoopmart.warehouse import DOCUMENT, STAR, Warehouse
from tests.builders import (
    GAME,
    NOON,
    append_topic_file,
    entry,
    event,
    make_df,
    make_box_score_line,
    make_payload,
    make_raw_input,
    rows,
)


@pytest.fixture
def topic(spark, tmp_path):
    return FolderTopic(spark, str(tmp_path / "topic"))


@pytest.fixture
def partitioned(spark, tmp_path):
    return FolderTopic(spark, str(tmp_path / "partitioned"), PARTITIONED_EVENTS)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


def generate_partitions() -> list[list[dict]]:
    """Generate three partitions with tied and out-of-order timestamps; a stat line can appear in any partition."""
    rng = random.Random(4)

    def make_message(partition: int, offset: int) -> dict:
        message_id = f"{partition}/{offset}"
        person_id = rng.randrange(6)
        team_id = rng.choice([10, 20])
        record = make_payload(
            person_id,
            team_id,
            points=offset,
            display_name=message_id,
            team_tricode=message_id,
        )
        is_valid = rng.random() < 0.8
        return {
            "msg_partition": partition,
            "msg_offset": offset,
            "msg_time": NOON + timedelta(minutes=offset // 3 + rng.randrange(5)),
            "msg_value": event(record, event_id=message_id) if is_valid else "{",
            "record": record if is_valid else None,
        }

    return [
        [make_message(partition, offset) for offset in range(size)]
        for partition, size in enumerate((24, 16, 20))
    ]


PARTITIONS = generate_partitions()


def get_ordered_messages() -> list[dict]:
    running_max_times = (
        accumulate((message["msg_time"] for message in partition), max)
        for partition in PARTITIONS
    )
    timed_messages = [
        pair
        for partition, times in zip(PARTITIONS, running_max_times, strict=True)
        for pair in zip(times, partition, strict=True)
    ]
    return [message for _, message in sorted(timed_messages, key=lambda pair: pair[0])]


def get_latest_messages(*key_fields: str) -> dict:
    return {
        tuple(map(message["record"].get, key_fields)): message
        for message in get_ordered_messages()
        if message["record"]
    }


def expected_lines() -> list[tuple]:
    latest_by_player = get_latest_messages("source_person_id")
    latest_by_team = get_latest_messages("source_team_id")
    return sorted(
        (
            GAME,
            team_id,
            person_id,
            latest["msg_partition"],
            latest["msg_offset"],
            latest["record"]["points"],
            0,
            0,
        )
        + (
            latest_by_player[person_id,]["record"]["display_name"],
            latest_by_team[team_id,]["record"]["team_tricode"],
        )
        for (team_id, person_id), latest in get_latest_messages(
            "source_team_id", "source_person_id"
        ).items()
    )


def send(topic: FolderTopic, *slices: slice) -> None:
    """Append one file to the topic containing a slice of each partition."""
    messages = [
        message
        for partition, offset_slice in zip(PARTITIONS, slices, strict=True)
        for message in partition[offset_slice]
    ]
    CommitLog(topic.spark, topic.path, topic.table).append(
        make_df(topic.spark, topic.table, messages), repr(slices)
    )


def to_kafka_rows(topic: FolderTopic):
    return topic.stream(1 << 30).toDF(
        "offset", "key", "value", "timestamp", "partition"
    )


NONE, ALL = slice(0), slice(None)


@pytest.mark.parametrize(
    "batches",
    [
        [(NONE, NONE, ALL), (ALL, ALL, NONE)],
        # The second batch also redelivers some messages.
        [(ALL, slice(5), slice(2)), (slice(3, 20), slice(2, None), slice(2, None))],
    ],
)
def test_star_output_is_independent_of_partition_interleaving(
    partitioned, warehouse, small_windows, batches
):
    for slices in batches:
        send(partitioned, *slices)
        lines_df = lines_from_stream(to_kafka_rows(partitioned), "events", warehouse)
    assert rows(lines_df) == expected_lines()

    consumer = Consumer(
        StreamSource(to_kafka_rows(partitioned), "events"), warehouse, STAR
    )
    invalid_offsets = sorted(
        (message["msg_partition"], message["msg_offset"])
        for message in get_ordered_messages()
        if not message["record"]
    )
    assert consumer.counters() == {
        STAR: Counters(60, 60 - len(invalid_offsets), len(invalid_offsets), 0, 2)
    }
    assert consumer.positions(STAR) == {"0": 23, "1": 15, "2": 19}
    assert (
        rows(consumer.dead_letters(), "msg_partition", "msg_offset") == invalid_offsets
    )


def test_limit_follows_topic_order_and_offsets_survive_checkpoint_reset(
    partitioned, warehouse, tmp_path
):
    send(partitioned, ALL, ALL, ALL)
    first_consumer = Consumer(partitioned, warehouse, DOCUMENT, limit=25).run()
    assert first_consumer.positions(DOCUMENT) == {
        str(message["msg_partition"]): message["msg_offset"]
        for message in get_ordered_messages()[:25]
    }

    second_consumer = Consumer(partitioned, warehouse, DOCUMENT)
    second_consumer.store = warehouse.store("another checkpoint")
    assert second_consumer.run().report()[DOCUMENT].consumed == 35
    stored_facts = rows(
        warehouse.view(DOCUMENT).facts, "source_team_id", "source_person_id", "points"
    )
    assert stored_facts == [
        (team_id, person_id, points)
        for _, team_id, person_id, _, _, points, *_ in expected_lines()
    ]


def test_streaming_jobs_support_partitioned_topics(partitioned, tmp_path):
    for slices in ((slice(9), ALL, NONE), (slice(9, None), NONE, ALL)):
        send(partitioned, *slices)
        corrected_totals = CorrectedTotals(
            partitioned, str(tmp_path / "corrected")
        ).run()
        sequencer = Sequencer(partitioned, str(tmp_path / "sequenced")).run()
    expected_points = [
        (team_id, sum(line[5] for line in expected_lines() if line[1] == team_id))
        for team_id in (10, 20)
    ]
    assert (
        rows(corrected_totals.result(), "source_team_id", "total_points")
        == expected_points
    )

    player_totals_df = (
        totals.RunningTotals(
            totals.PLAYER_TOTALS, sequencer.output, str(tmp_path / "totals")
        )
        .run()
        .result()
    )
    assert rows(player_totals_df, "source_person_id", "display_name") == sorted(
        {(line[2], line[8]) for line in expected_lines()}
    )
    deduplicated_df = Deduplicator(partitioned, str(tmp_path / "kept")).run().result()
    assert deduplicated_df.count() == sum(
        message["record"] is not None for message in get_ordered_messages()
    )


def test_key_partitioned_topic_yields_same_facts_as_single_partition(
    spark, data_root, partitioned, tmp_path
):
    source_topic = Dataset(spark, str(data_root / "sf0.001")).events()
    partitioned_df = source_topic.read().selectExpr(
        "*", "msg_offset AS given", "pmod(hash(msg_key), 5) AS msg_partition"
    )
    replay(
        number_rows(partitioned_df, "msg_offset", ["given"], ["msg_partition"]),
        ["given"],
        partitioned,
    )
    baseline_warehouse, partitioned_warehouse = (
        Warehouse(spark, str(tmp_path / name)) for name in ("one", "several")
    )
    Consumer(source_topic, baseline_warehouse, STAR).run()
    Consumer(partitioned, partitioned_warehouse, STAR).run()
    assert (
        rows(baseline_warehouse.view().facts.drop(*AUDIT_TIMESTAMP_FIELDS))
        == rows(partitioned_warehouse.view().facts.drop(*AUDIT_TIMESTAMP_FIELDS))
        != []
    )


def test_consumer_stops_at_limit_and_resumes_without_gaps(topic, warehouse):
    def run_consumer(limit, group="a"):
        consumer = Consumer(
            topic,
            warehouse,
            DOCUMENT,
            TriggerConfig(batch_size=3, batch_bytes=1),
            group=group,
            limit=limit,
        )
        return astuple(consumer.run().report()[DOCUMENT]), rows(
            consumer.dead_letters(), "msg_offset"
        )

    for offsets in (range(0, 60, 10), range(60, 90, 10)):
        append_topic_file(
            topic,
            {
                offset: "{" if offset in (10, 50) else event(make_payload(offset))
                for offset in offsets
            },
        )
    assert run_consumer(0) == ((0, 0, 0, 0, 0, None, None, "limit"), [])
    assert run_consumer(4) == ((4, 3, 1, 0, 2, 0, 30, "limit"), [10])
    assert rows(warehouse.view(DOCUMENT).facts, "source_person_id") == [0, 20, 30]
    # This run spans two micro-batches and reaches its limit on the topic's last message.
    assert run_consumer(5) == ((5, 4, 1, 0, 2, 40, 80, "limit"), [10, 50])
    assert run_consumer(5) == (astuple(RunReport()), [10, 50])
    assert rows(warehouse.view(DOCUMENT).facts, "source_person_id") == [
        0,
        20,
        30,
        40,
        60,
        70,
        80,
    ]
    assert run_consumer(1, group="b") == ((1, 1, 0, 0, 1, 0, 0, "limit"), [])


def test_polling_consumer_stops_when_idle(spark, topic, warehouse):
    consumer = Consumer(
        topic,
        warehouse,
        DOCUMENT,
        TriggerConfig(flush_interval=0.2, drain=False, idle_polls=25),
    )
    query = consumer.start()
    try:
        append_topic_file(topic, {0: event()})
        assert query.awaitTermination(120)
    finally:
        query.stop()
    assert consumer.report() == {DOCUMENT: RunReport(1, 1, 0, 0, 1, 0, 0, "idle")}

    start_time = time.monotonic()
    idle_consumer = Consumer(
        topic,
        warehouse,
        DOCUMENT,
        TriggerConfig(flush_interval=0.2, drain=False, idle_polls=5),
    ).run()
    assert 0.8 <= time.monotonic() - start_time < 30
    assert idle_consumer.report() == {DOCUMENT: RunReport()}


def test_producer_numbers_records_once_across_batches(spark, topic, monkeypatch):
    def spy_of(*args):
        calls.append(args)
        return original_of(*args)

    original_of, calls = OrderedGroups.of, []
    monkeypatch.setattr(OrderedGroups, "of", spy_of)
    with make_raw_input(
        spark,
        make_box_score_line(*map(entry, range(4))),
        make_box_score_line(*map(entry, range(4, 8))),
    ).parsed() as parsed:
        assert producer.Producer(topic, delivery_size=2).publish(parsed, 1, 5).sent == 5
    assert len(calls) == 1
    sent_rows = rows(
        topic.read(),
        "msg_offset",
        "int(get_json_object(msg_value, '$.payload.source_person_id'))",
    )
    assert sent_rows == list(enumerate(range(1, 6)))
