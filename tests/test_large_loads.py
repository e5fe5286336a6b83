"""Tests for the shuffle and write behavior of large loads, using small tables with lowered size thresholds."""

from collections import Counter
from dataclasses import replace

import pytest

from hoopmart.layouts.graph import PLAYED_IN
from hoopmart.operators.merge import source_order
from hoopmart.plans import batch
from hoopmart.plans.bucketing import BucketedStar
from hoopmart.sources.dataset import Dataset
from hoopmart.sources.topics import FolderTopic
from hoopmart.storage.paths import write_new
from hoopmart.storage.store import TableStore
from hoopmart.streaming.consumer import Consumer
from hoopmart.streaming.jobs import BATCH_BYTES_PER_CORE
from hoopmart.tables import DOCUMENTS, FACTS
from hoopmart.warehouse import STAR, Warehouse
from tests.builders import (
    GAME,
    append_topic_file,
    entry,
    event,
    make_fact,
    make_df,
    make_box_score_line,
    make_payload,
    make_raw_input,
    rows,
)
from tests.execution import get_executed_plan, without_broadcasts

EXISTING_FACTS = [
    make_fact(f"00224{game:05d}", person=person, points=1)
    for game in range(1, 201)
    for person in range(5)
]


@pytest.fixture
def shuffled(monkeypatch):
    """Force the large-merge path and return a counter of the rows shuffled by each table's writes."""
    shuffle_counts = Counter()

    def write_with_metrics(df, path, *args, **options):
        if options.get("partitionBy") == "games":
            exchanges = get_executed_plan(df).find("ShuffleExchange")
            shuffle_counts[path.split("/")[-2]] += sum(
                node.metric("shuffleRecordsWritten") for node in exchanges
            )
        write_new(df, path, *args, **options)

    monkeypatch.setattr("hoopmart.storage.store.write_new", write_with_metrics)
    monkeypatch.setattr("hoopmart.storage.store.SMALL_MERGE_ROWS", 0)
    monkeypatch.setattr("hoopmart.storage.store.MIN_ROWS_PER_FILE", 10)
    return shuffle_counts


@pytest.fixture
def warehouse(spark, tmp_path):
    dataset = Dataset(spark, str(tmp_path))
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    make_df(spark, FACTS, EXISTING_FACTS).write.parquet(dataset.path(FACTS))
    warehouse.adopt(dataset, [FACTS])
    return warehouse


def test_large_merge_matches_small_merge_and_shuffles_only_affected_games(
    spark, shuffled, monkeypatch, tmp_path
):
    def run_merge(store_name):
        store = TableStore(spark, str(tmp_path / store_name))
        store.replace(
            FACTS,
            make_df(
                spark,
                FACTS,
                [
                    *EXISTING_FACTS,
                    *EXISTING_FACTS[:3],
                    make_fact(None),
                    make_fact(team=None),
                ],
            ),
        )
        shuffled.clear()
        store.upsert(
            FACTS,
            make_df(spark, FACTS, incoming_facts).selectExpr(
                "*", source_order("points")
            ),
        )
        return rows(store.snapshot().read_with_order(FACTS)), shuffled[FACTS.name]

    keys = [
        (GAME, 10),
        (GAME, 10),
        (GAME, None),
        (None, 10),
        ("0022400900", 10),
        ("odd", 10),
        ("odd", 10),
    ]
    incoming_facts = [
        make_fact(game, team, points=points)
        for points, (game, team) in enumerate(keys, 2)
    ]
    original_conf = spark.conf.getAll
    large_result, shuffled_row_count = run_merge("large")
    assert shuffled_row_count < 100 and spark.conf.getAll == original_conf

    monkeypatch.setattr("hoopmart.storage.store.MIN_ROWS_PER_FILE", len(EXISTING_FACTS))
    compacted_result, shuffled_row_count = run_merge("compacted")
    assert shuffled_row_count > len(EXISTING_FACTS)
    monkeypatch.setattr(
        "hoopmart.storage.store.SMALL_MERGE_ROWS", 2 * len(EXISTING_FACTS)
    )
    assert large_result == compacted_result == run_merge("small")[0]


def test_limit_splits_duplicate_offsets_without_restaging_batch(
    spark, warehouse, monkeypatch, tmp_path
):
    def write_spy(df, *args, **options):
        staged_with_verdict.append("verdict" in df.columns)
        write_new(df, *args, **options)

    staged_with_verdict = []
    topic = FolderTopic(spark, str(tmp_path / "topic"))
    monkeypatch.setattr("hoopmart.storage.staging.write_new", write_spy)
    append_topic_file(topic, {0: "{", 1: event(make_payload(11)), 2: "["})
    append_topic_file(topic, {1: event(make_payload(12)), 3: event(make_payload(13))})
    for limit, expected_progress, new_fact_count, dead_letter_offsets in [
        (2, (2, 0, 1), 1, [0]),
        (None, (3, 1, 3), 3, [0, 2]),
    ]:
        consumer = Consumer(topic, warehouse, STAR, limit=limit).run()
        report = consumer.report()[STAR]
        assert (
            report.consumed,
            report.first_offset,
            report.last_offset,
        ) == expected_progress
        assert warehouse.view().facts.count() == len(EXISTING_FACTS) + new_fact_count
        assert rows(consumer.dead_letters(), "msg_offset") == dead_letter_offsets
    assert sum(staged_with_verdict) == 2


def test_recurring_batch_shuffles_only_affected_games_in_every_layout(
    spark, shuffled, tmp_path
):
    warehouse = Warehouse(spark, str(tmp_path))
    game_lines = (
        make_box_score_line(
            *(entry(person, game=f"00224{game:05d}", points=1) for person in range(5))
        )
        for game in range(100)
    )
    batch.load(make_raw_input(spark, *game_lines), warehouse)
    shuffled.clear()
    batch.recurring_batch(
        make_raw_input(
            spark,
            make_box_score_line(
                entry(1, points=5), entry(1, points=3), entry(9, points=7)
            ),
        ),
        warehouse,
    )
    assert all(0 < shuffled[table.name] < 50 for table in (FACTS, DOCUMENTS, PLAYED_IN))
    assert rows(warehouse.holdings(), "stat_lines", "total_points") == [(501, 509)] * 3
    assert rows(warehouse.store("document").read(DOCUMENTS), "doc_id") == list(
        range(1, 502)
    )


def test_consumer_started_on_empty_topic_does_not_shuffle_every_batch(
    spark, warehouse, tmp_path, capsys
):
    topic = FolderTopic(spark, str(tmp_path / "topic"))
    Consumer(topic, warehouse).topic.stream(BATCH_BYTES_PER_CORE).explain()
    assert "Exchange" not in capsys.readouterr().out
    append_topic_file(topic, {0: event()})
    assert [path.split(".")[-2] for path in topic.read().inputFiles()] == ["zstd"]


def test_seasons_in_one_bucket_are_written_by_multiple_tasks(
    spark, monkeypatch, tmp_path
):
    monkeypatch.setattr("hoopmart.plans.bucketing.ROWS_PER_TASK", 10)
    warehouse = Warehouse(spark, str(tmp_path))
    facts = [
        make_fact(f"002{year}{game:05d}")
        for year in range(20, 25)
        for game in range(20)
    ]
    stored_df = warehouse.store(STAR).replace(FACTS, make_df(spark, FACTS, facts))
    bucketed_star = BucketedStar(warehouse)
    bucketed_star.refresh(2)
    task_ids = [
        path.rpartition("/")[2].split("-")[1]
        for path in bucketed_star.view().facts.inputFiles()
    ]
    assert len(task_ids) == 10 and len(set(task_ids)) > 2
    assert rows(bucketed_star.view().facts) == rows(stored_df)


def test_consumer_does_not_shuffle_facts_of_unaffected_games(
    spark, warehouse, shuffled, tmp_path
):
    topic = FolderTopic(spark, str(tmp_path / "topic"))
    append_topic_file(
        topic,
        {
            0: event(make_payload(1, points=9)),
            1: event(make_payload(1, points=4)),
            2: event(make_payload(8, points=2)),
        },
    )
    Consumer(topic, warehouse, STAR).run()
    assert 0 < shuffled[FACTS.name] < 50
    assert rows(warehouse.view().facts, "count(*)", "sum(points)") == [(1_001, 1_005)]


def test_reload_does_not_shuffle_adopted_or_written_facts_of_unaffected_games(
    spark, warehouse, shuffled
):
    raw = make_raw_input(
        spark,
        make_box_score_line(entry(1, points=4)),
        make_box_score_line(entry(1, game="0022400900", points=2)),
    )
    load_results = []
    for _ in range(2):
        batch.load(raw, warehouse, STAR)
        load_results.append(rows(warehouse.view().facts.drop("updated_at")))
    assert 0 < shuffled[FACTS.name] < 100 and load_results[0] == load_results[1]
    assert rows(warehouse.view().facts, "count(*)", "sum(points)") == [(1_001, 1_005)]


def test_large_load_shuffles_each_stat_line_once_per_layout(spark, shuffled, tmp_path):
    def make_games_input(game_numbers, points):
        entries_per_game = (
            [
                entry(person, game=f"00224{game:05d}", points=points)
                for person in range(20)
            ]
            for game in game_numbers
        )
        return make_raw_input(
            session, *(make_box_score_line(*entries) for entries in entries_per_game)
        )

    session = without_broadcasts(spark)
    warehouse = Warehouse(session, str(tmp_path))
    batch.load(make_games_input(range(10), 1), warehouse)
    shuffled.clear()
    batch.load(make_games_input(range(5, 15), 2), warehouse)
    # 200 incoming rows merge with 100 existing rows. The 100 new document IDs and the game filter add to the shuffle.
    assert (
        shuffled[FACTS.name] < 350
        and shuffled[PLAYED_IN.name] < 350
        and shuffled[DOCUMENTS.name] < 450
    )
    assert rows(warehouse.holdings(), "stat_lines", "total_points") == [(300, 500)] * 3
    expected_id_expr = (
        "20 * int(right(source_game_id, 5)) + player.source_person_id + 1"
    )
    documents_df = warehouse.store("document").snapshot().read_with_order(DOCUMENTS)
    assert rows(documents_df, f"doc_id = {expected_id_expr}") == [True] * 300
    history_counts = Counter(
        rows(documents_df, "created_in", "updated_in", "created_at = updated_at")
    )
    assert history_counts == {(1, 1, True): 100, (1, 2, False): 100, (2, 2, True): 100}


@pytest.mark.parametrize("copies", [1, 400])
def test_merge_result_is_independent_of_partitioning(
    spark, monkeypatch, tmp_path, copies
):
    def run_merge(store_name):
        store = TableStore(spark, str(tmp_path / store_name))
        store.replace(
            table,
            make_df(
                spark,
                table,
                [*EXISTING_FACTS, *EXISTING_FACTS[:3], make_fact(team=None)],
            ),
        )
        for incoming_facts in (newer_facts, older_facts):
            with store.change("topic") as change:
                change.upsert(
                    table,
                    make_df(spark, table, incoming_facts).selectExpr(
                        "*", source_order("points")
                    ),
                )
        return rows(store.snapshot().read_with_order(table))

    table = replace(FACTS, keep_known=("player_status_comment",))
    newer_facts = [
        make_fact(person=1, points=points) for points in range(9, 9 + copies)
    ]
    older_facts = [
        make_fact(person=1, points=3, player_status_comment="rest"),
        make_fact(team=None, points=4),
        make_fact(person=7),
    ]
    small_result = run_merge("small")
    monkeypatch.setattr("hoopmart.storage.store.SMALL_MERGE_ROWS", 0)
    monkeypatch.setattr("hoopmart.storage.store.MERGE_ROWS_PER_TASK", 300)
    assert run_merge("large") == small_result
