"""Test deduplication of retried messages with watermark-bounded and unbounded state."""

from datetime import timedelta

import pytest

from hoopmart.sources.dataset import Dataset
from hoopmart.sources.replay import replay
from hoopmart.sources.topics import FolderTopic
from hoopmart.streaming.jobs import TriggerConfig
from hoopmart.streaming.routing import Deduplicator
from hoopmart.streaming.screening import Screener, ScreeningReport
from tests.builders import NOON, append_topic_file, event, rows
from tests.comparison import assert_matches_reference_sql
from tests.execution import remove_last_commit


@pytest.fixture
def topic(spark, tmp_path):
    return FolderTopic(spark, str(tmp_path / "topic"))


@pytest.fixture
def job(topic, tmp_path):
    return Screener(topic, str(tmp_path / "job"), allowed_delay=timedelta(minutes=10))


def timestamp_at(minute: float):
    return NOON + timedelta(minutes=minute)


def sent(event_id, minute=0) -> str:
    return event(
        event_id=event_id, ingested_at_utc=f"{timestamp_at(minute):%Y-%m-%dT%H:%M:%SZ}"
    )


def get_state_row_counts(job) -> list[int]:
    query = job.start()
    query.awaitTermination()
    return [
        progress.stateOperators[0].numRowsTotal for progress in query.recentProgress
    ]


def test_routing_handles_boundary_values_and_batch_replay(topic, job, tmp_path):
    unchecked = {
        4: sent(None),
        5: sent(None),
        6: sent("a", 1),
        7: event(event_id="a", ingested_at_utc="noon"),
    }
    append_topic_file(
        topic,
        {1: sent("a"), 2: sent("A"), 3: sent("a", -1), **unchecked, 8: "{", 9: None},
        msg_time=timestamp_at(0),
    )
    job.run()
    append_topic_file(topic, {10: sent("a"), 11: sent("b")}, msg_time=timestamp_at(10))
    append_topic_file(
        topic,
        {12: sent("a"), 13: sent("a"), 14: sent("c")},
        msg_time=timestamp_at(10) + timedelta(microseconds=1),
    )
    job.run()
    # The last micro-batch was empty and only advanced the watermark.
    remove_last_commit(tmp_path / "job", empty_batches=1)
    job.run()

    assert rows(job.result(), "route", "msg_offset", "delay_seconds") == [
        *(("late", offset, 600) for offset in (12, 13, 14)),
        *(("on_time", offset, None) for offset in (1, 2, 3, 11)),
        *(("unchecked", offset, None) for offset in unchecked),
    ]
    assert job.report() == ScreeningReport(on_time=4, unchecked=4, late=3, retries=1)
    assert rows(job.late_messages(), "msg_value") == [sent("a"), sent("a"), sent("c")]
    assert rows(job.output.read().filter("msg_offset > 5"), "msg_offset") == [6, 7, 11]


def test_state_is_evicted_and_messages_behind_watermark_are_not_lost(topic, job):
    append_topic_file(
        topic,
        {offset: sent(f"e{offset}") for offset in range(50)},
        msg_time=timestamp_at(1),
    )
    assert get_state_row_counts(job)[-1] == 50
    append_topic_file(topic, {50: sent("later", 60)}, msg_time=timestamp_at(61))
    assert get_state_row_counts(job) == [51, 1]

    append_topic_file(
        topic, {51: sent("e0"), 52: sent("straggler")}, msg_time=timestamp_at(2)
    )
    assert rows(job.run().late_messages(), "msg_offset", "route") == [
        (51, "out_of_order"),
        (52, "out_of_order"),
    ]
    assert job.report() == ScreeningReport(on_time=51, out_of_order=2)


def test_replay_in_small_batches_matches_reference_sql(spark, data_dir, tmp_path):
    archive = Dataset(spark, data_dir).events().read()
    replay_topic = FolderTopic(
        spark, str(tmp_path / "topic"), messages_per_file=archive.count() // 3
    )
    job = Screener(
        replay(archive, ["msg_time"], replay_topic),
        str(tmp_path / "job"),
        TriggerConfig(batch_bytes=1),
    )
    state_row_counts = get_state_row_counts(job)
    assert len(state_row_counts) > 3 and state_row_counts[-1] < job.report().on_time / 4
    assert job.report().retries > 0 == job.report().out_of_order
    assert_matches_reference_sql(
        job.result().drop("msg_offset", "msg_partition").toArrow(),
        "stayed_messages",
        data_dir,
    )
    assert job.output.read().select(*archive.columns).exceptAll(archive).isEmpty()


def test_rejects_negative_allowed_delay(topic, tmp_path):
    with pytest.raises(ValueError, match="negative"):
        Screener(topic, str(tmp_path), allowed_delay=timedelta(seconds=-1))


def test_unbounded_deduplication_does_not_store_payloads_in_state(
    spark, topic, tmp_path
):
    append_topic_file(topic, {1: sent("a"), 2: sent("a"), 3: sent(None)})
    job = Deduplicator(topic, str(tmp_path / "job")).run()
    remove_last_commit(tmp_path / "job")
    assert rows(job.run().result(), "msg_offset") == [1, 3]
    (state_row,) = (
        spark.read.format("statestore").load(str(tmp_path / "job/checkpoint")).collect()
    )
    assert "payload" not in str(state_row)
