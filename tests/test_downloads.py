import json
from datetime import date

import pytest

from hoopmart.ingest.box_scores import QUARANTINE
from hoopmart.ingest.listings import listing_rows
from hoopmart.plans import downloads
from hoopmart.plans.discovery import (
    BY_DATE,
    BY_ID,
    BY_KIND,
    CATCH_UP,
    Discovery,
    ScanConfig,
    Watermark,
    late_games,
)
from hoopmart.plans.listing_archive import ListingArchive, season_slices
from hoopmart.plans.nightly import NIGHTLY_PRODUCER, raw_log, run_nightly
from hoopmart.sources.topics import FolderTopic
from hoopmart.storage.store import TableStore
from hoopmart.streaming.consumer import Consumer
from hoopmart.streaming.events import validate_messages
from hoopmart.warehouse import Warehouse
from tests.builders import (
    entry,
    game_row,
    make_box_score_line,
    lines,
    make_schedule_entry,
    make_season_file,
    make_raw_input,
    rows,
    season_files,
    star,
    make_df_from_tuples,
)


@pytest.fixture
def download(spark):
    """Return the listings, downloaded lines and failed IDs for a download interrupted partway through game b."""
    season_files_df = season_files(
        spark,
        make_season_file(
            [
                make_schedule_entry("c"),
                make_schedule_entry("b"),
                make_schedule_entry("a"),
            ]
        ),
        make_season_file([make_schedule_entry("a")], folder="mirror"),
        make_season_file([make_schedule_entry("p")], "games_2024-25_Playoffs.json"),
    )
    bodies = [
        make_box_score_line(entry(game="a"), entry(game="c")),
        make_box_score_line(entry(game="p")),
        make_box_score_line(entry(game="b"))[:-1],
    ]
    return (
        season_files_df,
        lines(spark, *bodies),
        make_df_from_tuples(
            spark, [("b\t",), (" a",), ("",), ("b",), ("z",)], body="string"
        ),
    )


def test_rebuild_manifest(spark, download, tmp_path):
    store = TableStore(spark, str(tmp_path))
    expected = [
        ("feed", "2024-25", "Playoffs", 1, 1, ["p"], ["p"], []),
        ("feed", "2024-25", "Regular Season", 3, 1, ["a", "b", "c"], ["a"], ["a", "b"]),
        ("mirror", "2024-25", "Regular Season", 1, 1, ["a"], ["a"], ["a"]),
    ]
    assert rows(downloads.rebuild_manifest(*download, store)) == expected
    with pytest.raises(downloads.NoListedGamesError):
        downloads.rebuild_manifest(
            season_files(spark, make_season_file([])), *download[1:], store
        )
    written_rows = [
        json.loads(line)
        for path in tmp_path.glob("manifest/*/part-*")
        for line in path.read_text().splitlines()
    ]
    assert (
        sorted(tuple(row.values()) for row in written_rows)
        == rows(store.read(downloads.MANIFEST))
        == expected
    )


@pytest.mark.parametrize(
    ("selection", "code"),
    [({}, 2), ({"season_types": ["Playoffs"]}, 0), ({"season_label": "1999-00"}, 1)],
)
def test_download_status_exit_codes(download, selection, code):
    assert (
        downloads.exit_code(downloads.download_status(*download[:2], **selection))
        == code
    )


def test_download_plan(spark, download, tmp_path):
    plan_df = downloads.download_plan(*download, TableStore(spark, str(tmp_path)))
    assert rows(plan_df, "game_id", "fetch_order", "failed_before") == [
        ("b", 1, True),
        ("c", 2, False),
    ]
    assert (
        "".join(
            path.read_text()
            for path in sorted(tmp_path.glob("failed_game_ids/*/part-*"))
        )
        == "a\nb\nz\n"
    )


def test_archive_writes_empty_slices_and_skips_existing_slices(spark, tmp_path):
    archive = ListingArchive(spark, str(tmp_path))
    initial_files_df = season_files(
        spark,
        make_season_file([make_schedule_entry("b"), {}]),
        make_season_file(
            [make_schedule_entry("a"), make_schedule_entry("b")], folder="mirror"
        ),
    )
    archive.write(
        initial_files_df, season_slices(spark, [2024], ["Regular Season", "PlayIn"])
    )
    assert [
        path.read_text() for path in tmp_path.glob("games_2024-25_PlayIn.json/part-*")
    ] == ["[]\n"]

    updated_files_df = season_files(
        spark,
        *(
            make_season_file(
                [make_schedule_entry("x")], f"games_2024-25_{season_type}.json"
            )
            for season_type in ("PlayIn", "Playoffs")
        ),
    )
    slices = season_slices(spark, [2024], ["Regular Season", "PlayIn", "Playoffs"])
    for _ in range(2):
        archive.write(updated_files_df, slices)
    counts = rows(archive.counts(slices), "season_type", "listing_rows", "unique_games")
    assert counts == [("PlayIn", 0, 0), ("Playoffs", 1, 1), ("Regular Season", 4, 2)]
    archived_rows = rows(
        listing_rows(archive.season_files()), "file_id", "row_pos", "game_id"
    )
    assert [game_id for *_, game_id in archived_rows] == ["x", "b", None, "a", "b"]


@pytest.mark.parametrize(
    ("scan", "watermark", "year"),
    [
        (ScanConfig(BY_DATE, 2024, 2026), Watermark(None, None), 2024),
        (ScanConfig(BY_DATE, 2024, 2026), Watermark(date(2025, 12, 1), None), 2025),
        (ScanConfig(BY_DATE, 2024, 2026), Watermark(date(2031, 1, 1), None), 2026),
        (ScanConfig(), Watermark(date(2031, 1, 1), None), 2031),
        (ScanConfig(), Watermark(None, None), None),
        (
            ScanConfig(start_year=2000, lookback_years=3),
            Watermark(date(2025, 12, 1), None),
            2023,
        ),
        (ScanConfig(BY_ID, 2024, 2026), Watermark(None, "0042500401"), 2025),
        (ScanConfig(BY_ID, 2024, 2026), Watermark(None, "0041000401"), 2024),
        (ScanConfig(BY_ID, 2024, 2026), Watermark(None, "004x"), 2024),
    ],
)
def test_scan_start_year(scan, watermark, year):
    assert scan.first_year(watermark) == year


def test_discovery(spark):
    schedule = [
        make_schedule_entry("0022400009", day="2024-11-01"),
        make_schedule_entry("0022400003", day="2024-11-03"),
        make_schedule_entry("0022400003", day=" 2024-11-09T19:00:00"),
        make_schedule_entry("0022400003", day="postponed"),
        make_schedule_entry("0022400007", day="2024-11-8"),
        make_schedule_entry("0022400005", day="2024-11-20"),
        make_schedule_entry(None, day="2024-11-20"),
    ]
    season_files_df = season_files(
        spark,
        make_season_file(schedule),
        make_season_file(
            [make_schedule_entry("9", day="2024-12-01")], "games_2023-24_PlayIn.json"
        ),
    )
    star_schema = star(spark, games=[game_row("0022400005", day=date(2024, 11, 5))])
    columns = ("fetch_order", "source_game_id")
    assert rows(
        Discovery(season_files_df, star_schema, ScanConfig()).new_games(), *columns
    ) == [(1, "0022400007"), (2, "0022400003")]
    assert rows(
        Discovery(season_files_df, star_schema, ScanConfig(BY_ID)).new_games(), *columns
    ) == [(1, "0022400007"), (2, "0022400009")]
    assert rows(
        late_games(season_files_df, star_schema), "source_game_id", "days_behind"
    ) == [("0022400009", 4)]
    initial_discovery = Discovery(
        season_files_df, star(spark), ScanConfig(start_year=2024, max_new_games=2)
    )
    assert rows(initial_discovery.preview()) == [
        ("date", None, None, 2024, 4, 0, 2, ["0022400009", "0022400007"])
    ]


def test_discovery_by_game_type_finds_new_games_in_older_seasons(spark):
    old_season_file = make_season_file(
        [make_schedule_entry("0032200001"), make_schedule_entry("0032100001")],
        "games_2022-23_All_Star.json",
    )
    season_files_df = season_files(
        spark,
        old_season_file,
        make_season_file(
            [make_schedule_entry("0022400001"), make_schedule_entry("0052400001")]
        ),
    )
    star_schema = star(
        spark, games=map(game_row, ["0032100001", "0022400002", "0042400401"])
    )
    new_games_df = Discovery(
        season_files_df, star_schema, ScanConfig(BY_KIND)
    ).new_games()
    assert rows(new_games_df, "fetch_order", "source_game_id") == [
        (1, "0032200001"),
        (2, "0052400001"),
    ]


def test_nightly_recovers_from_failures_and_backfills_games_skipped_by_limit(
    spark, tmp_path, monkeypatch
):
    def fail(*args):
        raise OSError("stopped")

    entries_with_duplicate = [
        entry(game="a", points=2),
        entry(game="a", points=3),
        entry(2, game="a", points=4),
    ]
    latest_line = make_box_score_line(
        *entries_with_duplicate, entry(game="x"), entry(3, game="a", points="?")
    )
    other_lines = [
        make_box_score_line(entry(game=game_id, points=1)) for game_id in "bde"
    ]
    bodies = [
        make_box_score_line(entry(9, game="a")),
        latest_line,
        make_box_score_line(entry(game="a", points="n/a")),
        *other_lines,
    ]
    game_dates = {
        "a": "2025-01-05",
        "b": "2025-01-04",
        "c": "2025-01-05",
        "d": "2025-01-06",
        "e": "2025-01-06",
    }
    schedule = [
        make_schedule_entry(game_id, day=game_date)
        for game_id, game_date in game_dates.items()
    ]
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    topic = FolderTopic(spark, str(tmp_path / "topic"))
    # With only game b in the feed, fail once after writing the raw log and once after publishing.
    for failure_point in ((FolderTopic, "send"), (Consumer, "_on_batch")):
        with monkeypatch.context() as patch, pytest.raises(Exception, match="stopped"):
            patch.setattr(*failure_point, fail)
            run_nightly(
                make_raw_input(spark, other_lines[0], schedule=schedule),
                warehouse,
                topic,
                ScanConfig(),
            )

    feed = make_raw_input(spark, *bodies, schedule=schedule)
    result = run_nightly(
        feed, warehouse, topic, ScanConfig(lookback_years=2, max_new_games=3)
    )
    assert rows(result.games.drop("game_date")) == [
        ("a", "streamed", 2, 3, 2, 7),
        ("c", "failed", None, 0, 0, 0),
        ("d", "streamed", 5, 1, 1, 1),
    ]
    assert result.counts["stranded_games"] == 1
    assert run_nightly(
        feed, warehouse, topic, ScanConfig(CATCH_UP), run_id="late"
    ).report().first().asDict() == {
        "producer_run_id": "late",
        "latest_game_id": "d",
        "watermark_date": date(2025, 1, 6),
        "scan_start_year": 2024,
        "discovered_games": 5,
        "already_loaded_candidates": 3,
        "late_games": 2,
        "stranded_games": 0,
        "new_games": 2,
        "downloaded_games": 1,
        "failed_games": 1,
        "streamed_events": 1,
        "failed_game_ids": ["c"],
    }
    assert (
        run_nightly(feed, warehouse, topic, ScanConfig(CATCH_UP)).counts[
            "streamed_events"
        ]
        == 0
    )

    assert rows(raw_log(warehouse).read()) == sorted([latest_line, *other_lines])
    sent_df = validate_messages(topic.read()).filter(
        f"trace.producer_name = '{NIGHTLY_PRODUCER}'"
    )
    expected_game_lines = ["b1", "a1", "a2", "a3", "d1", "e1"]
    assert rows(sent_df, "msg_offset", "source_game_id || trace.source_line") == list(
        enumerate(expected_game_lines)
    )
    assert rows(
        warehouse.quarantine.read(QUARANTINE), "line_id", "row_key", "reason"
    ) == [(2, 4, "bad_number")]
    assert rows(warehouse.holdings(), "stat_lines", "total_points") == [(5, 10)] * 3
