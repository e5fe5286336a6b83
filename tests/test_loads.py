import re
import time
from datetime import date
from decimal import Decimal

import pytest

from hoopmart.analytics import overviews
from hoopmart.ingest.box_scores import QUARANTINE
from hoopmart.layouts import graph
from hoopmart.layouts.documents import build_star_view
from hoopmart.plans import batch, summaries
from hoopmart.plans.backfill import backfill_seasons
from hoopmart.plans.stream_files import stream_files
from hoopmart.plans.verify import verify_warehouse
from hoopmart.reports import seasons, teams
from hoopmart.reports import summaries as summary_reports
from hoopmart.sources.topics import FolderTopic
from hoopmart.storage.store import TableStore
from hoopmart.streaming.producer import Producer
from hoopmart.tables import (
    DIM_DATE,
    DIM_GAME,
    DIM_PLAYER,
    DIM_POSITION,
    DOCUMENTS,
    FACTS,
    AUDIT_TIMESTAMP_FIELDS,
)
from hoopmart.warehouse import ALL_LAYOUTS, DOCUMENT, GRAPH, LAYOUTS, STAR, Warehouse
from tests.builders import (
    GAME,
    OTHER_GAME,
    entry,
    make_df,
    game_row,
    make_box_score_line,
    make_schedule_entry,
    make_season_file,
    make_raw_input,
    rows,
    season_files,
)
from tests.execution import get_executed_plan, started_jobs, without_broadcasts

OLD_GAME = "0022300001"
FIRST_LINE = make_box_score_line(
    entry(1, points=5, position="G", firstName="Ana", teamName="Owls"),
    entry(
        2,
        points=7,
        position="PG",
        plusMinusPoints=-2.5,
        fieldGoalsPercentage=0.12345,
        freeThrowsPercentage=45,
    ),
    entry(3, team=20, points=9, teamName="Elks"),
    entry(4, points="n/a"),
)
CORRECTION = make_box_score_line(entry(1, points=6, firstName="Anna", teamName="Hawks"))


def content(warehouse, layouts=ALL_LAYOUTS):
    """Return the rows of every table in the given layouts, keyed by table name and excluding audit timestamps."""
    return {
        table.name: rows(
            warehouse.store(layout).read(table).drop(*AUDIT_TIMESTAMP_FIELDS)
        )
        for layout in layouts
        for table in LAYOUTS[layout].TABLES
    }


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture(scope="module")
def loaded(spark, tmp_path_factory):
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("loaded")))
    assert batch.load(
        make_raw_input(spark, FIRST_LINE, CORRECTION), warehouse
    ) == batch.LoadReport(ALL_LAYOUTS, 4, 1)
    return warehouse


def test_load_populates_star_tables(loaded):
    star_store = loaded.store(STAR)
    columns = (
        "points",
        "position_code",
        "plus_minus_points",
        "field_goals_percentage",
        "free_throws_percentage",
    )
    assert rows(star_store.read(FACTS), "source_person_id", *columns) == [
        (1, 6, "", 0, None, None),
        (2, 7, None, -3, Decimal("0.1235"), None),
        (3, 9, "", 0, None, None),
    ]
    assert rows(star_store.read(DIM_GAME)) == [
        (GAME, "regular_season", date(2025, 1, 5), "2024-25", "AAA vs. BBB", 10, 20)
    ]
    assert rows(star_store.read(DIM_DATE)) == [
        (20250105, date(2025, 1, 5), 5, 1, "January", 1, 2025, 7, "Sunday", True)
    ]
    assert rows(
        star_store.read(DIM_PLAYER),
        "source_person_id",
        "first_name",
        "primary_position",
    )[:2] == [
        (1, "Anna", ""),
        (2, "", "PG"),
    ]
    assert star_store.read(DIM_POSITION).count() == 6
    assert rows(loaded.quarantine.read(QUARANTINE), "row_key", "reason") == [
        (3, "bad_number")
    ]


def test_graph_preserves_history_and_has_no_dangling_edges(loaded):
    snapshot = loaded.store(GRAPH).snapshot()
    assert rows(snapshot.read(graph.HAS_POSITION)) == [
        (1, ""),
        (1, "G"),
        (2, "PG"),
        (3, ""),
    ]
    endpoint_ids = {
        node_id
        for edge in rows(graph.edges(snapshot), "src", "dst")
        for node_id in edge
    }
    assert endpoint_ids <= set(rows(graph.nodes(snapshot), "node_id"))


def test_verification_passes_valid_warehouse_and_detects_integrity_violations(
    spark, loaded, warehouse
):
    assert rows(verify_warehouse(loaded)) == []
    with warehouse.store(GRAPH).change() as change:
        change.replace(
            graph.POSITION, make_df(spark, graph.POSITION, [{"position_code": "G"}] * 2)
        )
        change.replace(graph.HAS_POSITION, loaded.store(GRAPH).read(graph.HAS_POSITION))
    assert rows(verify_warehouse(warehouse)) == [
        ("edge_has_position to node_player", 4),
        ("edge_has_position to node_position", 3),
        ("node_position key", 1),
        ("node_position seeds", 5),
    ]


@pytest.fixture(scope="module")
def corrected(spark, tmp_path_factory):
    """Return a warehouse with a prior-season game and a game reloaded with an earlier date and revised stat lines."""
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("corrected")))
    batch.load(
        make_raw_input(
            spark, FIRST_LINE, make_box_score_line(entry(game=OLD_GAME, points=1))
        ),
        warehouse,
    )
    schedule = [
        make_schedule_entry(day="2024-12-30"),
        make_schedule_entry(team=20, day="2024-12-30", matchup="BBB @ AAA"),
    ]
    correction_line = make_box_score_line(
        entry(7), entry(2, points=8, position="C"), entry(5)
    )
    batch.load(make_raw_input(spark, correction_line, schedule=schedule), warehouse)
    return warehouse


@pytest.mark.parametrize(
    "report",
    [
        teams.team_detail,
        seasons.season_standings,
        overviews.calendar_position_rollup,
        lambda star: star.games,
    ],
)
def test_reports_match_across_layouts_after_correction(corrected, report):
    star_result, *other_results = (
        rows(report(corrected.view(layout))) for layout in ALL_LAYOUTS
    )
    assert star_result
    assert other_results == [star_result, star_result]


@pytest.mark.parametrize(
    ("layout", "table"),
    [(STAR, FACTS), (DOCUMENT, DOCUMENTS), (GRAPH, graph.PLAYED_IN)],
)
def test_load_does_not_rewrite_other_season_partitions(corrected, layout, table):
    files = corrected.store(layout).read(table).inputFiles()
    assert {re.search(r"(\d)-\w+/games=(\d+)", file).groups() for file in files} == {
        ("1", "00223"),
        ("2", "00224"),
    }


@pytest.mark.parametrize(
    ("layout", "table"),
    [(STAR, FACTS), (DOCUMENT, DOCUMENTS), (GRAPH, graph.PLAYED_IN)],
)
def test_season_report_is_lazy_and_prunes_other_season_partitions(
    spark, corrected, layout, table
):
    warehouse = Warehouse(without_broadcasts(spark), corrected.root.path)
    with started_jobs(spark) as jobs:
        report_df = seasons.season_standings(
            warehouse.view(layout).of_season("2024-25")
        )
    assert not jobs
    scans = [
        scan
        for scan in get_executed_plan(report_df).scans(table)
        if "points" in scan.text
    ]
    assert [
        ("dynamicpruning" in scan.text, scan.metric("numPartitions")) for scan in scans
    ] == [(True, 1)]
    assert rows(report_df) == rows(
        seasons.season_standings(corrected.view(layout)).filter(
            "season_label = '2024-25'"
        )
    )


def test_document_ids_follow_insertion_order(corrected):
    actual = rows(
        corrected.store(DOCUMENT).read(DOCUMENTS), "doc_id", "player.source_person_id"
    )
    assert actual == list(enumerate([1, 2, 3, 1, 7, 5], 1))


def test_rosters_use_season_label_of_each_team_document(spark):
    team_documents = (
        {
            "doc_id": team,
            "source_game_id": GAME,
            "season_label": season,
            "team": {"source_team_id": team},
        }
        for team, season in ((10, "2023-24"), (20, "2024-25"))
    )
    star_view = build_star_view(
        make_df(
            spark,
            DOCUMENTS,
            (
                {**document, "player": {"source_person_id": 1}}
                for document in team_documents
            ),
        )
    )
    assert rows(
        teams.team_season_rosters(star_view), "source_team_id", "season_label"
    ) == [(10, "2023-24"), (20, "2024-25")]


def test_streaming_load_matches_batch_load(spark, loaded, warehouse, tmp_path):
    producer = Producer(
        FolderTopic(spark, str(tmp_path / "topic"), messages_per_file=2)
    )
    for _ in range(2):
        report, counters = stream_files(
            make_raw_input(spark, FIRST_LINE, CORRECTION),
            producer,
            warehouse,
            batch_size=2,
        )
    assert report.sent == 4
    assert {
        (counts.consumed, counts.loaded, counts.flushes) for counts in counters.values()
    } == {(4, 4, 2)}
    assert content(warehouse) == content(loaded)


def test_events_are_loaded_while_producer_is_still_sending(spark, warehouse, tmp_path):
    fact_counts_after_send = []

    class MonitoredTopic(FolderTopic):
        def send(self, *args):
            send_result = super().send(*args)
            deadline = time.monotonic() + 120
            while warehouse.store(STAR).snapshot().version.number <= len(
                fact_counts_after_send
            ):
                assert time.monotonic() < deadline
                time.sleep(0.1)
            fact_counts_after_send.append(warehouse.view().facts.count())
            return send_result

    producer = Producer(MonitoredTopic(spark, str(tmp_path / "topic")), delivery_size=2)
    assert (
        stream_files(make_raw_input(spark, FIRST_LINE), producer, warehouse, STAR)[
            0
        ].sent
        == 3
    )
    assert fact_counts_after_send == [2, 3]


def test_rerun_completes_failed_layout_and_changes_only_update_timestamps(
    spark, loaded, warehouse, monkeypatch
):
    def raise_store_error(*args):
        raise OSError("graph store is down")

    raw = make_raw_input(spark, FIRST_LINE, CORRECTION)
    with monkeypatch.context() as patch, pytest.raises(OSError, match="down"):
        patch.setattr(graph, "upserts", raise_store_error)
        batch.recurring_batch(raw, warehouse)
    assert (
        warehouse.store(GRAPH).snapshot().version.number
        == warehouse.summaries.snapshot().version.number
        == 0
    )
    audited_tables = ((STAR, FACTS), (DOCUMENT, DOCUMENTS))
    initial_timestamps = [
        rows(warehouse.store(layout).read(table), *AUDIT_TIMESTAMP_FIELDS)[0]
        for layout, table in audited_tables
    ]

    assert batch.recurring_batch(raw, warehouse) == {
        "agg_team_game_totals": 2,
        "agg_player_season_totals": 3,
    }
    assert content(warehouse) == content(loaded)
    for (layout, table), (initial_created_at, initial_updated_at) in zip(
        audited_tables, initial_timestamps, strict=True
    ):
        timestamps = rows(warehouse.store(layout).read(table), *AUDIT_TIMESTAMP_FIELDS)
        assert all(
            created_at == initial_created_at and updated_at > initial_updated_at
            for created_at, updated_at in timestamps
        )


def test_limit_selects_first_records(spark, warehouse):
    raw = make_raw_input(spark, FIRST_LINE, CORRECTION)
    assert rows(batch.dry_run(raw.lines, limit=2).drop("generated_at")) == [
        (2, 1, 1, 2)
    ]
    assert batch.load(raw, warehouse, DOCUMENT, limit=2).records_read == 2
    assert rows(warehouse.holdings(), "layout", "stat_lines", "total_points") == [
        ("document", 2, 12),
        ("graph", 0, 0),
        ("star", 0, 0),
    ]


def test_incremental_refresh_matches_full_rebuild(spark, warehouse):
    other_line = make_box_score_line(
        entry(1, game=OTHER_GAME, points=2), entry(5, game=OTHER_GAME, points=3)
    )
    batch.load(make_raw_input(spark, FIRST_LINE, other_line), warehouse, STAR)
    assert summaries.refresh_incrementally(warehouse).count() == 5

    # The reload assigns OTHER_GAME a season, which also applies to the stat line that is not reloaded.
    reload_input = make_raw_input(
        spark,
        FIRST_LINE,
        make_box_score_line(entry(1, game=OTHER_GAME, points=4)),
        schedule=[make_schedule_entry(), make_schedule_entry(OTHER_GAME)],
    )
    batch.load(reload_input, warehouse, STAR)
    changes_df = summaries.refresh_incrementally(warehouse)
    assert rows(
        changes_df,
        "season_label",
        "source_person_id",
        "change",
        "games_played",
        "avg_points",
    ) == [
        ("", 1, "deleted", None, None),
        ("", 5, "deleted", None, None),
        ("2024-25", 1, "updated", 2, Decimal("4.50")),
        ("2024-25", 5, "inserted", 1, Decimal("3.00")),
    ]
    summary_df = warehouse.summaries.read(summary_reports.PLAYER_SEASON_SUMMARY)
    star_view = warehouse.view()
    assert rows(summary_df) == rows(summary_reports.player_season_totals(star_view))
    assert rows(warehouse.summaries.read(summary_reports.TEAM_GAME_SUMMARY)) == rows(
        summary_reports.team_game_totals(star_view)
    )
    assert summaries.refresh_incrementally(warehouse).count() == 0


def test_document_summaries_keep_stale_rows(spark, tmp_path):
    def make_documents_df(points_by_game):
        nested_fields = {
            "team": {"source_team_id": 10},
            "player": {"source_person_id": 1},
        }
        documents = (
            {"source_game_id": game, "stats": {"points": points}, **nested_fields}
            for game, points in points_by_game.items()
        )
        return make_df(spark, DOCUMENTS, documents)

    store = TableStore(spark, str(tmp_path))
    summaries.merge_document_summaries(make_documents_df({"a": 1, "b": 2}), store)
    summaries.merge_document_summaries(
        make_documents_df({"b": 5, "c": None, None: 4}), store
    )
    team_games_df = store.read(summary_reports.DOCUMENT_TEAM_GAME_SUMMARY)
    assert rows(team_games_df, "source_game_id", "total_points") == [
        ("a", 1),
        ("b", 5),
        ("c", 0),
    ]
    player_seasons_df = store.read(summary_reports.DOCUMENT_PLAYER_SEASON_SUMMARY)
    assert rows(player_seasons_df, "season_label", "games_played", "avg_points") == [
        ("", 3, 3.0)
    ]


def test_backfill_updates_only_games_with_missing_season(spark, warehouse):
    games = [
        game_row("a", season=" "),
        game_row("b", season=None),
        game_row("c", season="", day=None),
        game_row("d"),
    ]
    warehouse.store(STAR).replace(DIM_GAME, make_df(spark, DIM_GAME, games))
    season_files_df = season_files(
        spark,
        make_season_file(
            [make_schedule_entry("a"), make_schedule_entry("d")],
            "games_2010-11_Playoffs.json",
        ),
        make_season_file([make_schedule_entry("a")]),
    )
    assert rows(backfill_seasons(season_files_df, warehouse)) == [
        ("a", "2010-11", "listing"),
        ("b", "2024-25", "date"),
        ("c", None, "none"),
    ]
    labels = rows(warehouse.view().games, "source_game_id", "season_label")
    assert labels == [("a", "2010-11"), ("b", "2024-25"), ("c", ""), ("d", "2024-25")]
