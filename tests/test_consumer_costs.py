"""Tests for consumer batch staging and the fact-to-game join strategy."""

from hoopmart.operators.frames import join_dimension
from hoopmart.record import GAME_ID
from hoopmart.sources.topics import FolderTopic
from hoopmart.storage.paths import write_new
from hoopmart.streaming.consumer import Consumer
from hoopmart.warehouse import STAR, Warehouse
from tests.builders import (
    GAME,
    OTHER_GAME,
    append_topic_file,
    event,
    make_fact,
    game_row,
    rows,
    star,
)
from tests.execution import get_executed_plan, without_broadcasts


def test_staged_batch_is_compressed_and_keeps_only_dead_letter_ids(
    spark, monkeypatch, tmp_path
):
    def spy_write_new(df, path, **options):
        write_new(df, path, **options)
        if "verdict" in df.columns:
            staged_writes.append(
                (options.get("compression"), rows(spark.read.parquet(path), "event_id"))
            )

    staged_writes = []
    topic = FolderTopic(spark, str(tmp_path / "topic"))
    monkeypatch.setattr("hoopmart.storage.staging.write_new", spy_write_new)
    append_topic_file(
        topic, {0: event(event_id="good"), 1: event(event_id="bad", schema_version="0")}
    )
    consumer = Consumer(
        topic, Warehouse(spark, str(tmp_path / "warehouse")), STAR
    ).run()
    assert staged_writes == [("zstd", [None, "bad"])]
    assert rows(consumer.dead_letters(), "event_id", "verdict") == [
        ("bad", "bad_version")
    ]


def test_large_fact_table_uses_hash_join_when_dimension_fits_in_memory(
    spark, monkeypatch
):
    star_schema = star(
        without_broadcasts(spark),
        [make_fact(), make_fact(OTHER_GAME), make_fact(None)],
        [game_row()],
    )
    monkeypatch.setattr("hoopmart.operators.frames.SORTED_ROWS_PER_TASK", 0)
    for hash_row_limit, expected_join in [
        (1, "ShuffledHashJoinExec"),
        (0, "SortMergeJoinExec"),
    ]:
        monkeypatch.setattr(
            "hoopmart.operators.frames.HASHED_ROWS_PER_TASK", hash_row_limit
        )
        joined_df = join_dimension(star_schema.facts, star_schema.games, GAME_ID)
        assert [node.name for node in get_executed_plan(joined_df).find("Join")] == [
            expected_join
        ]
        assert rows(joined_df, GAME_ID, "season_label") == [
            (None, None),
            (GAME, "2024-25"),
            (OTHER_GAME, None),
        ]
