import json

import pyarrow.parquet as pq
import pytest

from hoopmart.ingest.box_scores import clean_lines
from hoopmart.ingest.records import RawInput
from hoopmart.ingest.uniform import extract_game_ids, normalize_lines
from hoopmart.plans.bulk_download import BoxScoreArchive, DownloadReport
from hoopmart.plans.downloads import FAILED_IDS, MANIFEST
from hoopmart.record import BOX_SCORE_FIELDS, SOURCE_FIELD_NAMES
from hoopmart.sources.files import read_numbered_lines
from hoopmart.storage.store import Transaction
from tests.builders import (
    entry,
    make_box_score_line,
    lines,
    make_schedule_entry,
    make_season_file,
    rows,
    season_files,
    make_df_from_tuples,
)

# Synthetic box scores, intentionally malformed.
MALFORMED_GAMES = [
    {
        "extra": 1,
        "points": {"10": "7", "2": 1.50, "02": 9, "x": 9, "7": 10**25},
        "gameId": {"10": "b", "2": "a", "02": "c", "x": "d", "7": None},
        "comment": 'said "no"\n\\ é😀',
        "teamCity": "",
        "minutes": None,
        "assists": [1, {"a": True}],
        "steals": {"2": {"deep": [None]}, "10": False, "7": -2.5e-7},
        "blocks": {},
    },
    {"gameId": {"0": 22400001}},
]


def normalize_box_score(body: str) -> tuple[list, list[str]]:
    game, row_keys = json.loads(body), {}
    for key in sorted(
        filter(str.isdecimal, game["gameId"]), key=lambda key: (int(key), len(key))
    ):
        row_keys.setdefault(int(key), key)
    fields = []
    for name, source_name in SOURCE_FIELD_NAMES.items():
        raw_value = game.get(
            source_name, "" if BOX_SCORE_FIELDS[name] == "string" else 0
        )
        values = [
            raw_value.get(key) if isinstance(raw_value, dict) else raw_value
            for key in row_keys.values()
        ]
        fields.append(
            (source_name, {str(index): value for index, value in enumerate(values)})
        )
    return fields, sorted(set(SOURCE_FIELD_NAMES.values()) - game.keys())


def test_normalize_lines_preserves_values_and_types(spark, data_root):
    sample_bodies = pq.read_table(data_root / "sf0.001/box_score_lines.parquet")[
        "body"
    ].to_pylist()
    bodies = [
        *map(json.dumps, MALFORMED_GAMES),
        '{"gameId": {}}',
        '{"gameId": "a"}',
        make_box_score_line(entry())[:-1],
        *sample_bodies,
    ]
    game_ids_df = extract_game_ids(lines(spark, *bodies))
    assert rows(game_ids_df.filter("line_id <= 5")) == [(1, "a"), (2, "22400001")]
    for row in normalize_lines(
        lines(spark, *bodies).join(game_ids_df, "line_id")
    ).collect():
        expected_fields, filled_fields = normalize_box_score(bodies[row.line_id - 1])
        assert (list(json.loads(row.body).items()), row.filled_fields) == (
            expected_fields,
            filled_fields,
        )
        assert row.player_rows == len(expected_fields[0][1]) and "\n" not in row.body


def test_interrupted_download_resumes_and_updates_manifest(
    spark, tmp_path, monkeypatch
):
    def interrupt_publish(transaction):
        raise InterruptedError

    season_files_df = season_files(
        spark,
        make_season_file(
            [
                make_schedule_entry("c"),
                make_schedule_entry("b"),
                make_schedule_entry("a"),
            ]
        ),
        make_season_file([make_schedule_entry("p")], "games_2024-25_Playoffs.json"),
        make_season_file(
            [make_schedule_entry("o")], "games_2010-11_Regular_Season.json"
        ),
    )
    initial_lines = [
        make_box_score_line(entry(game=game_id, points=points))
        for game_id, points in (("a", 1), ("a", 2), ("p", 3), ("o", 4))
    ]
    failed_ids_df = make_df_from_tuples(spark, [(" a",), ("z",), ("",)], body="string")
    archive = BoxScoreArchive(spark, str(tmp_path))
    feed = RawInput(lines(spark, *initial_lines), season_files_df)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Transaction, "publish", interrupt_publish)
        archive.download(feed, failed_ids_df, season_types=["Playoffs"])
    with pytest.raises(FileExistsError, match="resume"):
        archive.download(feed, failed_ids_df)

    second_run = archive.download(feed, failed_ids_df, resume=True)
    assert rows(second_run.games, "game_id", "status", "failed_before", "line_id") == [
        ("a", "written", True, 2),
        ("b", "failed", False, None),
        ("c", "failed", False, None),
        ("o", "written", False, 4),
        ("p", "skipped", False, None),
    ]
    updated_feed = RawInput(
        lines(
            spark,
            make_box_score_line(entry(game="b", points=5)),
            make_box_score_line(entry(game="a", points=6)),
        ),
        season_files_df,
    )
    third_run = archive.download(
        updated_feed, failed_ids_df.limit(0), start_year=2024, resume=True
    )
    assert third_run.report == DownloadReport(written=1, skipped=2, failed=1)
    assert rows(third_run.games.filter("failed_before"), "game_id") == ["b", "c"]
    assert rows(archive.books.read(FAILED_IDS)) == ["c", "z"]
    assert rows(
        archive.books.read(MANIFEST),
        "expected_game_ids",
        "completed_game_ids",
        "failed_game_ids",
    ) == [
        (["a", "b", "c"], ["a", "b"], ["c"]),
        (["o"], ["o"], []),
        (["p"], ["p"], []),
    ]
    cleaned_df = clean_lines(read_numbered_lines(spark, archive.lines_path))
    assert rows(cleaned_df, "source_game_id", "points") == [
        ("a", 2),
        ("b", 5),
        ("o", 4),
        ("p", 3),
    ]
