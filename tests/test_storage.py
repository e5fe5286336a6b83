import random
from types import SimpleNamespace

import pytest

from hoopmart.operators.frames import run_concurrently
from hoopmart.operators.merge import source_order
from hoopmart.sources.topics import FolderTopic, KafkaTopic, open_topic
from hoopmart.storage.paths import Folder
from hoopmart.storage.staging import (
    Staging,
    released_afterwards,
    get_shared_folder,
    stage,
    use_local_folder,
)
from hoopmart.storage.store import TableStore
from hoopmart.tables import CHANGELOG, Table
from tests.builders import NOON, messages, rows, make_df_from_tuples

ITEMS = Table(
    "items",
    {"id": "int", "latest": "string", "known": "string", "first": "string"},
    key=("id",),
    keep_known=("known",),
    keep_first=("first",),
)
TAGS = Table("tags", {"id": "int"}, key=("id",))
SCORES = Table(
    "scores",
    {"source_game_id": "string", "points": "int"},
    key=("source_game_id",),
    by_game=True,
)


@pytest.fixture
def store(spark, tmp_path):
    return TableStore(spark, str(tmp_path / "store"))


def items(spark, *records):
    """Build an ITEMS DataFrame from tuples that each start with the row's source offset."""
    return make_df_from_tuples(
        spark, records, place="bigint", **ITEMS.columns
    ).selectExpr("*", source_order("place"))


def test_upsert_applies_column_merge_rules(spark, store):
    first_df = items(
        spark,
        (2, 1, "b", None, "x"),
        (1, 1, "a", "k", "x"),
        (3, 2, "c", "old", "x"),
        (4, 3, "d", "d", "x"),
    )
    second_df = items(
        spark, (1, 1, None, None, "a"), (1, 2, "e", "", "a"), (1, 4, "f", None, "a")
    )
    for batch_df in (first_df, second_df, second_df):
        with store.change() as txn:
            txn.upsert(ITEMS, batch_df)
    assert rows(store.read(ITEMS)) == [
        (1, None, "k", "x"),
        (2, "e", "", "x"),
        (3, "d", "d", "x"),
        (4, "f", None, "a"),
    ]


def test_upsert_handles_out_of_order_batches_from_same_source(spark, store):
    rng = random.Random(5)
    updates = [
        (
            offset,
            rng.randrange(6),
            f"v{offset}",
            rng.choice([None, None, f"k{offset}"]),
            "x",
        )
        for offset in range(42)
    ]
    expected = {}
    for _, key, latest, known, first in updates:
        expected[key] = (key, latest, known or expected.get(key, [None] * 3)[2], first)

    rng.shuffle(updates)
    for start in range(0, len(updates), 7):
        with store.change(source="topic") as txn:
            txn.upsert(ITEMS, items(spark, *updates[start : start + 7]))
    assert rows(store.read(ITEMS)) == sorted(expected.values())


def test_source_offset_order_still_applies_after_other_transactions(spark, store):
    for source, updates in [
        ("topic", [(9, 1, "nine", "nine", ""), (9, 2, "nine", "nine", "")]),
        (None, [(0, 2, "load", None, "")]),
        ("topic", [(5, 1, "five", "five", ""), (5, 2, "five", "five", "")]),
    ]:
        with store.change(source) as txn:
            txn.upsert(ITEMS, items(spark, *updates))
    assert rows(store.read(ITEMS), "latest", "known") == [
        ("five", "nine"),
        ("nine", "nine"),
    ]


def test_only_affected_partitions_are_written_and_override_adopted_rows(
    spark, store, tmp_path
):
    def make_scores_df(points_by_game):
        return make_df_from_tuples(spark, points_by_game.items(), **SCORES.columns)

    expected = {
        "0022300001": 1,
        "0022400001": 2,
        "0022400002": 3,
        "002240000001": 4,
        "odd": 5,
        None: 6,
    }
    make_scores_df(expected).write.parquet(str(tmp_path / "adopted"))
    with store.change() as txn:
        txn.adopt(SCORES, str(tmp_path / "adopted"))
    for update in ({"0022400001": 20, "0042400101": 7}, {}, {"0042400102": 8, "": 9}):
        expected |= update
        assert rows(store.upsert(SCORES, make_scores_df(update))) == rows(
            make_scores_df(expected)
        )
    written_partitions = sorted(
        (path.parent.name[9], path.name[:11])
        for path in tmp_path.glob("store/scores/*/games=*")
    )
    assert written_partitions == [
        ("2", "games=00224"),
        ("2", "games=00424"),
        ("4", "games=00424"),
        ("4", "games=other"),
    ]
    assert rows(store.snapshot().read(SCORES, ["00223", "00424"]), "points") == [
        1,
        7,
        8,
    ]

    with store.change() as txn:
        txn.replace_matching(
            SCORES,
            make_scores_df({"0022300001": 0, "odd": 0}).drop("points"),
            make_scores_df({"odd": 50}),
        )
    assert rows(store.read(SCORES), "points") == [3, 4, 6, 7, 8, 9, 20, 50]


def test_failed_transaction_commits_nothing(spark, store):
    store.replace(TAGS, make_df_from_tuples(spark, [(1,)], id="int"))
    with pytest.raises(Exception, match="disk full"), store.change() as txn:
        txn.upsert(ITEMS, items(spark, (1, 1, "a", "a", "a")))
        txn.replace(
            TAGS, spark.range(1).selectExpr("int(raise_error('disk full')) AS id")
        )
    assert (rows(store.read(TAGS)), rows(store.read(ITEMS))) == ([1], [])


def test_reads_are_snapshot_isolated_and_stale_commit_is_rejected(spark, store):
    snapshot_df = store.replace(TAGS, make_df_from_tuples(spark, [(1,)], id="int"))
    with pytest.raises(FileExistsError), store.change() as stale_txn:
        stale_txn.replace(TAGS, make_df_from_tuples(spark, [(3,)], id="int"))
        store.replace(TAGS, make_df_from_tuples(spark, [(2,)], id="int"))
    assert rows(snapshot_df) == rows(store.snapshot(1).read(TAGS)) == [1]
    assert rows(store.read(TAGS)) == [2]


def test_staging_writes_to_shared_folder_and_removes_only_its_files_on_exit(
    spark, tmp_path
):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set("spark.checkpoint.dir", str(tmp_path))
    (tmp_path / "other.txt").write_text("someone else's")
    with Staging(session) as staging:
        staged_df, metrics = staging.stage_measured(session.range(4), total="sum(id)")
        assert (rows(staged_df), metrics) == ([0, 1, 2, 3], {"total": 6})
        assert list(tmp_path.rglob("*.parquet"))
    assert [path.name for path in tmp_path.rglob("*") if path.is_file()] == [
        "other.txt"
    ]


def test_staged_tables_can_be_released_individually_or_on_context_exit(spark):
    def exists(staged_df):
        return Folder(spark, staged_df.inputFiles()[0]).exists()

    outer_df = stage(spark.range(1))
    with released_afterwards():
        staging = Staging(spark)
        discarded_df, *inner_dfs = staging.stage(spark.range(1)), *run_concurrently(
            spark, [lambda: stage(spark.range(1))] * 2
        )
        staging.discard(discarded_df)
        assert [*map(exists, (discarded_df, *inner_dfs))] == [False, True, True]
    assert [*map(exists, (outer_df, *inner_dfs))] == [True, False, False]


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_folder_requires_checkpoint_dir_on_cluster(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_local_mode_uses_configured_folder_or_falls_back_to_warehouse_dir(monkeypatch):
    context = SimpleNamespace(master="local[4]", getCheckpointDir=lambda: None)
    session = SimpleNamespace(
        conf={"spark.sql.warehouse.dir": "wh"}, sparkContext=context
    )
    monkeypatch.setattr("hoopmart.storage.staging._local_folder", None)
    assert get_shared_folder(session) == "wh"
    use_local_folder("scratch")
    assert get_shared_folder(session) == "scratch"


def test_few_large_staged_rows_are_read_in_multiple_partitions(spark):
    with Staging(spark) as staging:
        staged_df = staging.stage(
            spark.range(0, 8, 1, 8).selectExpr("repeat('x', 10000) AS body")
        )
        assert staged_df.selectExpr("spark_partition_id()").distinct().count() > 1


def test_folder_topic_assigns_consecutive_offsets_and_deduplicates_sends(
    spark, tmp_path
):
    topic = FolderTopic(spark, str(tmp_path / "topic"))
    assert topic.read().count() == 0
    for label, values in (
        ("a", {0: "x", 1: "y"}),
        ("a", {0: "x", 1: "y"}),
        ("empty", {}),
        ("b", {0: "z"}),
    ):
        topic.send(messages(spark, values), label)
    assert rows(topic.read(), "msg_offset", "msg_value") == [
        (0, "x"),
        (1, "y"),
        (2, "z"),
    ]


def test_retrying_send_interrupted_before_publish_is_idempotent(
    spark, tmp_path, monkeypatch
):
    def interrupt_publish(*args):
        raise InterruptedError

    topic = FolderTopic(spark, str(tmp_path / "topic"))
    with monkeypatch.context() as patch:
        patch.setattr(Folder, "publish", interrupt_publish)
        for label in ("a", "b"):
            with pytest.raises(InterruptedError):
                topic.send(messages(spark, {0: label}), label)
    for label in ("b", "a", "a", "b"):
        assert topic.send(messages(spark, {0: label}), label) == 1
    assert rows(topic.read(), "msg_offset", "msg_value") == [(0, "b"), (1, "a")]


def test_last_number_avoids_linear_scan(spark, tmp_path):
    def record_probe(number):
        probes.append(number)
        return str(number)

    probes = []
    for number in range(1, 5001):
        (tmp_path / str(number)).touch()
    assert Folder(spark, str(tmp_path)).last_number(record_probe) == 5000
    assert len(probes) < 50


def test_kafka_record_conversion_round_trips(spark):
    topic = open_topic(spark, "kafka://one:9092,two:9092/A,B", CHANGELOG)
    assert isinstance(topic, KafkaTopic)
    assert (
        topic.read_options(800_000).items()
        >= {"subscribe": "A,B", "maxOffsetsPerTrigger": "500"}.items()
    )
    schema = {
        "topic": "string",
        "offset": "bigint",
        "key": "binary",
        "value": "binary",
        "timestamp": "timestamp",
    }
    kafka_df = make_df_from_tuples(
        spark, [("A", 8, b"k", b"new", NOON), ("A", 7, b"k", b"old", NOON)], **schema
    )
    messages_df = topic.from_kafka(kafka_df.selectExpr("*", "3 AS partition"))
    assert (messages_df.columns, rows(messages_df, "msg_partition")) == (
        [*CHANGELOG.columns, "msg_partition"],
        [3, 3],
    )
    assert [tuple(row) for row in topic.to_kafka(messages_df).collect()] == [
        ("A", "k", "old"),
        ("A", "k", "new"),
    ]
