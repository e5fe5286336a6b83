"""Test that writes rewrite only affected partitions and reads prune unneeded ones."""

import json
import random
from dataclasses import replace

import pytest

from hoopmart.ingest.records import RawInput
from hoopmart.layouts import graph
from hoopmart.operators.reduction import bloom_semi_join
from hoopmart.plans import batch, summaries
from hoopmart.plans.bucketing import BucketedStar, RefreshResult
from hoopmart.plans.changes import changes_between
from hoopmart.plans.discovery import with_stored_flag
from hoopmart.reports import seasons
from hoopmart.reports.summaries import (
    PLAYER_SEASON_SUMMARY,
    TEAM_GAME_SUMMARY,
    player_season_totals,
    team_game_totals,
)
from hoopmart.sources.topics import FolderTopic
from hoopmart.storage.partitioning import Partitioning, choose_key_partition_count
from hoopmart.storage.staging import Staging
from hoopmart.storage.store import Snapshot, TableStore
from hoopmart.streaming.consumer import Consumer
from hoopmart.streaming.corrections import CURRENT_LINES, SCOREBOARD, Scoreboard
from hoopmart.streaming.dashboard import (
    ENTITY_STATE,
    PLAYER_LEADERBOARD,
    Dashboard,
    LiveLeaderboard,
)
from hoopmart.streaming.totals import PLAYER_TOTALS, TEAM_GAME_TOTALS, RunningTotals
from hoopmart.tables import CHANGELOG, DIM_GAME, DIM_PLAYER, DOCUMENTS, FACTS, Table
from hoopmart.warehouse import DOCUMENT, GRAPH, STAR, Warehouse
from tests.builders import (
    GAME,
    append_topic_file,
    entry,
    event,
    make_box_score_line,
    lines,
    make_schedule_entry,
    make_season_file,
    make_payload,
    make_raw_input,
    rows,
    season_files,
    make_df_from_tuples,
)
from tests.execution import get_executed_plan, started_jobs, without_broadcasts

POINTS = Table("points", {"id": "bigint", "points": "int"}, key=("id",), by_key=True)
PARTITIONED_TABLES = {
    STAR: (FACTS, DIM_GAME, DIM_PLAYER),
    DOCUMENT: (DOCUMENTS,),
    GRAPH: (graph.PLAYER, graph.GAME, *graph.EDGES),
}
GAMES = [f"002{year}{serial:05d}" for year in (22, 23, 24) for serial in range(1, 21)]


@pytest.fixture
def store(spark, tmp_path):
    return TableStore(spark, str(tmp_path / "store"))


@pytest.fixture(scope="module")
def warehouse(spark, tmp_path_factory):
    """Load 60 games (three seasons, 300 players) into all layouts and summaries. Tests share and mutate this data."""
    players = range(5)
    games = (
        make_box_score_line(
            *(entry(5 * i + player, 10 + player % 2, game) for player in players)
        )
        for i, game in enumerate(GAMES)
    )
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("warehouse")))
    schedules = {
        year: [make_schedule_entry(game) for game in GAMES if int(game[3:5]) == year]
        for year in (22, 23, 24)
    }
    listings = (
        make_season_file(schedule, f"games_20{year}-{year + 1}_Regular_Season.json")
        for year, schedule in schedules.items()
    )
    batch.recurring_batch(
        RawInput(lines(spark, *games), season_files(spark, *listings)), warehouse
    )
    return warehouse


def points(spark, points_by_id):
    return make_df_from_tuples(spark, points_by_id.items(), **POINTS.columns)


def get_table_files(store, table):
    return set(store.read(table).inputFiles())


def partitions(paths):
    return {path.split("/")[-2] for path in paths}


def assert_one_file_replaced(files_before, files_after):
    assert len(files_before) > 2
    assert len(files_after - files_before) == 1 and len(files_before - files_after) <= 1


def test_key_partitioned_upserts_stay_correct_as_table_grows(spark, store):
    rng = random.Random(1)
    expected = {}
    partition_counts = []
    for size in (1, 0, 3, 200, 2, 150, 5_000):
        updates = {rng.randrange(10_000): rng.randrange(99) for _ in range(size)}
        updates |= dict.fromkeys(list(expected)[:size], -size)
        expected |= updates
        assert rows(store.upsert(POINTS, points(spark, updates))) == sorted(
            expected.items()
        )
        partition_counts.append(store.snapshot().version.key_partitions[POINTS.name])
    assert partition_counts == sorted(partition_counts) and partition_counts[3:] == [
        8,
        8,
        8,
        64,
    ]

    previous_snapshot = store.snapshot()
    min_id = min(expected)
    store.upsert(POINTS, points(spark, {min_id: 7}).selectExpr("int(id)", "points"))
    assert rows(store.read(POINTS)) == sorted((expected | {min_id: 7}).items())
    changed_df = store.snapshot().loaded_since(previous_snapshot, POINTS)
    assert (rows(changed_df, "id"), len(changed_df.inputFiles())) == ([min_id], 1)


def test_key_partition_count_is_high_only_for_large_tables():
    sizes = (10_000, 750_000, 4_000_000, 20_000_000, 1_000_000_000)
    assert [choose_key_partition_count(size) for size in sizes] == [
        64,
        64,
        64,
        512,
        16_384,
    ]


def test_game_partition_is_derived_without_regex_backtracking(spark):
    partitioning = Partitioning.by_game(FACTS, 5)
    prefix_partitions = {GAME: "00224", "00224000001": "002240", "1" * 45: "1" * 40}
    malformed_ids = [
        None,
        "",
        "002240001",
        "1" * 46,
        f"{GAME}\n",
        f" {GAME}",
        "002240000\u0663",
    ]
    games = make_df_from_tuples(
        spark,
        [(game,) for game in (*prefix_partitions, *malformed_ids)],
        source_game_id="string",
    )
    hash_partitions = dict(
        rows(games, "source_game_id", "'other' || pmod(xxhash64(source_game_id), 256)")
    )
    assert (
        dict(rows(partitioning.labelled(games))) == hash_partitions | prefix_partitions
    )
    assert "regexp_extract" not in partitioning.value


def test_loading_many_players_writes_bounded_number_of_files(spark, store):
    edges = spark.range(70_000).selectExpr(
        "id AS source_person_id", "id % 30 AS source_team_id"
    )
    assert store.upsert(graph.REPRESENTED_TEAM, edges).count() == 70_000
    assert len(get_table_files(store, graph.REPRESENTED_TEAM)) == 64


def test_existing_table_keeps_its_partitioning_until_replaced(spark, store):
    def make_scores_df(points_by_game):
        return make_df_from_tuples(spark, points_by_game.items(), **coarse.columns)

    coarse = Table(
        "scores",
        {"source_game_id": "string", "points": "int"},
        key=("source_game_id",),
        by_game=True,
    )
    fine = replace(coarse, game_digits=3)
    store.upsert(coarse, make_scores_df({"0022400001": 1, "0022401001": 2}))
    assert rows(store.upsert(fine, make_scores_df({"0022401001": 3})), "points") == [
        1,
        3,
    ]
    assert partitions(get_table_files(store, fine)) == {"games=00224"}

    store.replace(fine, store.read(fine))
    assert rows(store.upsert(coarse, make_scores_df({"0022400001": 4})), "points") == [
        3,
        4,
    ]
    assert partitions(get_table_files(store, fine)) == {
        "games=0022400",
        "games=0022401",
    }


def test_changes_supersede_adopted_rows_without_rewriting_unchanged_rows(
    spark, store, tmp_path
):
    expected = dict.fromkeys(range(1_000), 0)
    points(spark, expected).write.parquet(str(tmp_path / "adopted"))
    with store.change() as change:
        change.adopt(POINTS, str(tmp_path / "adopted"))
    store.upsert(POINTS, points(spark, {5: 1}))
    with store.change() as change:
        change.replace_matching(
            POINTS, points(spark, {6: 0, 7: 0}).select("id"), points(spark, {7: 2})
        )
    del expected[6]
    assert rows(store.read(POINTS)) == sorted((expected | {5: 1, 7: 2}).items())
    assert len(list(tmp_path.glob("store/points/*/keys=*/*.parquet"))) <= 3


def test_version_diff_reads_only_modified_partitions(spark, store):
    store.replace(POINTS, points(spark, dict.fromkeys(range(2_000), 0)))
    store.upsert(POINTS, points(spark, {1: 0, 2: None, -3: 3}))
    with store.change() as change:
        change.replace_matching(
            POINTS, points(spark, {4: 0}).select("id"), POINTS.empty(spark)
        )
    changes = changes_between(store.snapshot(1), store.snapshot(), POINTS)
    assert rows(changes) == [
        (-3, 3, "inserted", []),
        (2, None, "updated", ["points"]),
        (4, 0, "deleted", []),
    ]
    assert (
        len(partitions(changes.inputFiles())) <= 4 < len(get_table_files(store, POINTS))
    )


def test_latest_season_filter_is_lazy_and_prunes_partitions(spark, warehouse):
    with started_jobs(spark) as jobs:
        facts = (
            Warehouse(without_broadcasts(spark), warehouse.root.path)
            .view()
            .of_latest_season()
            .facts
        )
    assert not jobs
    assert [
        scan.metric("numPartitions") for scan in get_executed_plan(facts).scans(FACTS)
    ] == [1]
    assert set(rows(facts, "source_game_id")) == set(GAMES[-20:])


def test_single_game_load_rewrites_one_file_per_table(spark, warehouse):
    tables = [
        (warehouse.store(layout), table)
        for layout, group in PARTITIONED_TABLES.items()
        for table in group
    ]
    tables += [
        (warehouse.summaries, TEAM_GAME_SUMMARY),
        (warehouse.summaries, PLAYER_SEASON_SUMMARY),
    ]
    files_before = [get_table_files(*table) for table in tables]
    batch.load(
        make_raw_input(
            spark, make_box_score_line(entry(200, points=31, firstName="Ana"))
        ),
        warehouse,
    )
    summaries.refresh_incrementally(warehouse)
    for table, old_files in zip(tables, files_before, strict=True):
        assert_one_file_replaced(old_files, get_table_files(*table))
    assert rows(
        warehouse.view(GRAPH).players.filter("first_name = 'Ana'"), "source_person_id"
    ) == [200]
    assert rows(warehouse.summaries.read(PLAYER_SEASON_SUMMARY)) == rows(
        player_season_totals(warehouse.view())
    )


def test_single_event_batch_rewrites_one_file_per_table(spark, warehouse, tmp_path):
    tables = [
        (warehouse.store(layout), table)
        for layout, group in PARTITIONED_TABLES.items()
        for table in group
    ]
    files_before = [get_table_files(*table) for table in tables]
    topic = FolderTopic(spark, str(tmp_path / "topic"))
    append_topic_file(
        topic, {0: event(make_payload(999, game_date="2025-01-05T00:00:00Z"))}
    )
    Consumer(topic, warehouse).run()
    for table, old_files in zip(tables, files_before, strict=True):
        assert_one_file_replaced(old_files, get_table_files(*table))
    assert rows(warehouse.holdings(), "games", "players") == [(60, 301)] * 3


def test_stored_games_are_pruned_and_filtered_before_any_shuffle(spark, warehouse):
    session = without_broadcasts(spark)
    candidates = make_df_from_tuples(
        session, [(GAME,), ("0022400999",), ("odd",)], source_game_id="string"
    )
    with Staging(session) as staging:
        flagged_df = with_stored_flag(
            candidates, Warehouse(session, warehouse.root.path).view(), staging
        )
        (shuffle,) = [
            node
            for node in get_executed_plan(flagged_df).find("ShuffleExchange")
            if node.scans(DIM_GAME)
        ]
        assert [scan.metric("numOutputRows") for scan in shuffle.scans(DIM_GAME)] == [
            20
        ]
        assert shuffle.metric("shuffleRecordsWritten") == 1
        assert rows(flagged_df) == [(GAME, True), ("0022400999", False), ("odd", False)]


@pytest.mark.parametrize(("cells", "most"), [(1 << 20, 510), (4, 20_000)])
def test_bloom_filter_has_no_false_negatives_even_when_saturated(
    spark, monkeypatch, cells, most
):
    monkeypatch.setattr("hoopmart.operators.reduction.MAX_CELLS", cells)
    candidate_ids = rows(
        bloom_semi_join(spark.range(20_000), spark.range(0, 20_000, 40), "id")
    )
    assert (
        set(range(0, 20_000, 40)) <= set(candidate_ids) and len(candidate_ids) <= most
    )


def test_bucketed_star_refreshes_incrementally_and_joins_without_shuffle(
    spark, warehouse
):
    bucketed = BucketedStar(warehouse)
    assert not bucketed.exists() and not rows(bucketed.view().facts)
    assert bucketed.refresh(3) == RefreshResult(3, ["22", "23", "24"])
    facts_before = bucketed.view().facts
    count_before = warehouse.view().facts.count()
    batch.load(
        make_raw_input(
            spark,
            make_box_score_line(entry(777, game=GAMES[25])),
            make_box_score_line(entry(778, game="odd")),
        ),
        warehouse,
        STAR,
    )
    assert [bucketed.refresh() for _ in range(2)] == [
        RefreshResult(3, ["23", "other"]),
        RefreshResult(3, []),
    ]
    assert facts_before.count() == count_before

    view = BucketedStar(
        Warehouse(without_broadcasts(spark), warehouse.root.path)
    ).view()
    assert not get_executed_plan(team_game_totals(view)).find("Exchange")
    (join,) = get_executed_plan(player_season_totals(view)).find("SortMergeJoin")
    assert not join.find("Exchange")
    for report in (team_game_totals, player_season_totals, seasons.season_leaders):
        assert rows(report(view)) == rows(report(warehouse.view()))
    season_facts = view.of_games_where("source_game_id LIKE '00222%'").facts
    assert [
        scan.metric("numPartitions")
        for scan in get_executed_plan(season_facts).scans(FACTS)
    ] == [1]
    assert bucketed.refresh(2) == RefreshResult(2, ["22", "23", "24", "other"])


@pytest.fixture
def conferences(spark):
    return make_df_from_tuples(
        spark, [("AAA", "East")], team_tricode="string", conference="string"
    )


@pytest.fixture
def files_read(monkeypatch):
    """Record the input files of every snapshot read, keyed by table name."""
    original_read, files_by_table = Snapshot._read, {}

    def spy_read(snapshot, table, only):
        result = original_read(snapshot, table, only)
        files_by_table.setdefault(table.name, set()).update(result.inputFiles())
        return result

    monkeypatch.setattr(Snapshot, "_read", spy_read)
    return files_by_table


def test_correction_reads_and_rewrites_only_affected_partition(
    spark, files_read, tmp_path
):
    def publish_and_run(first_offset, points_by_game):
        records = (
            make_payload(game=game, home_away="home", points=score)
            for game, score in points_by_game.items()
        )
        append_topic_file(topic, dict(enumerate(map(event, records), first_offset)))
        board.run()
        totals.run()

    topic = FolderTopic(spark, str(tmp_path / "topic"))
    board = Scoreboard(topic, str(tmp_path / "board"))
    totals = RunningTotals(TEAM_GAME_TOTALS, topic, str(tmp_path / "totals"))
    tables = [
        (board.store, CURRENT_LINES),
        (board.store, SCOREBOARD),
        (totals.store, TEAM_GAME_TOTALS.table),
    ]
    games = [f"00224{serial:05d}" for serial in (999, 1_000, 1_999, 2_000, 99_999)]
    publish_and_run(0, dict.fromkeys(games, 2))
    files_before = [get_table_files(*table) for table in tables]

    files_read.clear()
    publish_and_run(10, {games[1]: 7})
    assert [partitions(files_read[table.name]) for _, table in tables] == [
        {"games=0022401"}
    ] * 3
    for table, old_files in zip(tables, files_before, strict=True):
        assert_one_file_replaced(old_files, get_table_files(*table))
    assert dict(rows(board.result(), "source_game_id", "home_points")) == dict.fromkeys(
        games, 2
    ) | {games[1]: 7}
    assert dict(
        rows(totals.result(), "source_game_id", "team_points")
    ) == dict.fromkeys(games, 2) | {games[1]: 9}


def test_sparse_backlog_uses_coarser_partitions_and_applies_corrections(
    spark, tmp_path
):
    topic = FolderTopic(spark, str(tmp_path / "topic"))
    board = Scoreboard(topic, str(tmp_path / "board"))
    games = [f"00224{1_000 * i:05d}" for i in range(100)]
    append_topic_file(
        topic,
        {
            i: event(make_payload(game=game, home_away="home", points=2))
            for i, game in enumerate(games)
        },
    )
    board.run()
    files_before = {
        table: get_table_files(board.store, table)
        for table in (CURRENT_LINES, SCOREBOARD)
    }
    assert [len(partitions(files)) for files in files_before.values()] == [10, 10]

    append_topic_file(
        topic, {100: event(make_payload(game=games[42], home_away="home", points=7))}
    )
    assert dict(
        rows(board.run().result(), "source_game_id", "home_points")
    ) == dict.fromkeys(games, 2) | {games[42]: 7}
    for table, old_files in files_before.items():
        assert_one_file_replaced(old_files, get_table_files(board.store, table))


def test_live_leaderboard_reads_one_partition_and_replaces_demoted_leader(
    spark, conferences, files_read, tmp_path
):
    topic = FolderTopic(spark, str(tmp_path / "topic"))
    job = LiveLeaderboard(PLAYER_LEADERBOARD, conferences, topic, str(tmp_path / "job"))
    append_topic_file(
        topic,
        {
            person: event(make_payload(person, team_tricode="AAA", points=person))
            for person in range(300)
        },
    )
    files_before = get_table_files(job.run().store, PLAYER_TOTALS.table)

    files_read.clear()
    append_topic_file(
        topic, {300: event(make_payload(298, team_tricode="AAA", points=-200))}
    )
    scorers = job.run().result().filter("category = 'points'")
    assert len(partitions(files_read[PLAYER_TOTALS.table.name])) == 1
    assert rows(scorers, "leader_rank", "total") == list(
        enumerate([299, 297, 296, 295, 294], 1)
    )
    assert_one_file_replaced(
        files_before, get_table_files(job.store, PLAYER_TOTALS.table)
    )


def test_dashboard_matches_full_ranking_as_totals_and_teams_change(
    spark, conferences, files_read, tmp_path
):
    def apply_and_verify(updates, teams_df=conferences):
        totals.update(updates)
        field_names = ("SOURCE_PERSON_ID", "TOTAL_POINTS", "TEAM_TRICODE")
        states = (
            dict(zip(field_names, (key, *values), strict=True))
            for key, values in updates.items()
        )
        append_topic_file(
            changelog,
            {next(offsets): json.dumps(state) for state in states},
            topic="PLAYER_STREAM_TOTALS",
        )
        job = Dashboard(teams_df, changelog, str(tmp_path / "job")).run()
        tricodes = rows(teams_df, "team_tricode")
        ranked = sorted(
            (key for key in totals if totals[key][1] in tricodes),
            key=lambda key: (-totals[key][0], key),
        )
        assert [
            player.source_person_id for player in job.result().first().top_scorers
        ] == ranked[:5]
        return job, ranked

    changelog = FolderTopic(spark, str(tmp_path / "changelog"), CHANGELOG)
    rng = random.Random(2)
    totals = {}
    offsets = iter(range(10_000))
    apply_and_verify({1: (5, "AAA")})
    _, ranked = apply_and_verify(
        {
            person: (rng.randrange(900), rng.choice(["AAA", "AAA", "BBB"]))
            for person in range(600)
        }
    )
    # Demote more leaders than the per-partition top-N lists hold in total.
    job, ranked = apply_and_verify(dict.fromkeys(ranked[:250], (0, "AAA")))

    files_before = get_table_files(job.store, ENTITY_STATE)
    files_read.clear()
    apply_and_verify({ranked[0]: (999, "BBB")})
    assert len(partitions(files_read[ENTITY_STATE.name])) == 1
    assert_one_file_replaced(files_before, get_table_files(job.store, ENTITY_STATE))
    apply_and_verify(
        {0: (1, "AAA")},
        conferences.selectExpr("explode(array('AAA', 'BBB')) AS team_tricode"),
    )
