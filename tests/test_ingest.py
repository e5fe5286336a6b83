import gzip
import hashlib
import json
from datetime import date

import pytest

from hoopmart.ingest import box_scores, listings, records
from hoopmart.ingest.export import export_lines
from hoopmart.record import (
    COUNT_COLUMNS,
    STAT_LINE_KEY,
    PERCENTAGE_COLUMNS,
    SOURCE_FIELD_NAMES,
)
from hoopmart.sources import files
from hoopmart.sources.dataset import Dataset
from tests.builders import (
    GAME,
    OTHER_GAME,
    entry,
    make_fact,
    make_box_score_line,
    lines,
    make_schedule_entry,
    make_season_file,
    make_raw_input,
    rows,
    season_files,
    star,
)


def test_flatten_aligns_fields_by_row_key(spark):
    body = json.dumps(
        {
            "points": {"10": 3, "2": 2, "7": 99},
            "gameId": {
                "0": GAME,
                "10": GAME,
                "2": None,
                "x": GAME,
                "-1": GAME,
                "99999999999": GAME,
            },
            "comment": " rest ",
            "blocks": 1,
            "steals": None,
            "Assists": {"0": 5},
        }
    )
    columns = (
        "row_key",
        "source_game_id",
        "points",
        "player_status_comment",
        "blocks",
        "steals",
        "assists",
    )
    assert rows(box_scores.flatten(lines(spark, body)), *columns) == [
        (0, GAME, None, " rest ", "1", None, None),
        (2, None, "2", " rest ", "1", None, None),
        (10, GAME, "3", " rest ", "1", None, None),
    ]


def test_flatten_preserves_numeric_literals(spark):
    literals = [
        "1.50",
        "1e3",
        "-2E-2",
        "0.0001",
        "-0",
        "-0.0",
        "12345678.5",
        "0.125",
        "3.0",
        "1e999",
        "1" * 30,
    ]
    bodies = [
        f'{{"gameId": {{"0": "a\\": 1.50"}}, "points": {{"0": {number}}}, "blocks": {number}}}'
        for number in literals
    ]
    assert rows(
        box_scores.flatten(lines(spark, *bodies)),
        "line_id",
        "source_game_id",
        "points",
        "blocks",
    ) == [
        (line_id, 'a": 1.50', number, number)
        for line_id, number in enumerate(literals, 1)
    ]


def test_cleaning_fills_defaults(spark):
    body = make_box_score_line(
        entry(
            person="42",
            team=" 1.9 ",
            firstName=" Ana\t",
            familyName="Lind",
            points="10",
            minutes=" 3:05 ",
        ),
        entry(
            person=None,
            team="",
            nameI="B. Oak",
            position=" ",
            fieldGoalsPercentage=0.5,
            plusMinusPoints="-2.5",
        ),
        entry(game=" 7", teamCity=None),
    )
    columns = (
        *STAT_LINE_KEY,
        "display_name",
        "team_city",
        "position_code",
        "points",
        "minutes_played_seconds",
    )
    assert rows(
        box_scores.clean_lines(lines(spark, body)),
        "row_key",
        *columns,
        "field_goals_percentage",
        "plus_minus_points",
    ) == [
        (0, GAME, 1, 42, "Ana Lind", "", None, 10, 185, None, 0.0),
        (1, GAME, 0, 0, "B. Oak", "", None, 0, 0, 0.5, -2.5),
        (2, " 7", 10, 1, "Unknown Player", "", None, 0, 0, None, 0.0),
    ]


def test_validation_accepts_or_rejects_every_row(spark):
    # Synthetic, deliberately malformed input lines.
    truncated_line = make_box_score_line(entry())[:-1]
    mixed_line = make_box_score_line(
        entry(),
        entry(game=" ", points="x"),
        entry(points=2**31, assists="n/a", freeThrowsPercentage="inf"),
    )
    validated_df = box_scores.validate_lines(
        lines(
            spark,
            " ",
            truncated_line,
            "[]",
            '{"gameId": "1"}',
            '{"gameId": {}}',
            mixed_line,
        )
    )
    assert rows(validated_df, "line_id", "row_key", "reason", "bad_fields") == [
        (2, -1, "bad_json", []),
        (3, -1, "bad_json", []),
        (4, -1, "no_game_id", []),
        (6, 0, None, []),
        (6, 1, "no_game_id", []),
        (6, 2, "bad_number", ["assists", "free_throws_percentage", "points"]),
    ]
    rejected_content = {
        (line_id, key): content
        for line_id, key, content in rows(
            box_scores.get_rejected_records(validated_df),
            "line_id",
            "row_key",
            "raw_content",
        )
    }
    assert rejected_content[2, -1] == truncated_line
    assert json.loads(rejected_content[6, 2])["assists"] == "n/a"


def test_strict_mode_raises_on_malformed_line(spark):
    assert (
        box_scores.flatten(
            lines(spark, make_box_score_line(entry()), ""), strict=True
        ).count()
        == 1
    )
    with pytest.raises(Exception, match="malformed box-score line 2 of games.jsonl"):
        box_scores.flatten(
            lines(spark, make_box_score_line(entry()), "{"), strict=True
        ).collect()


def test_parse_listing_rows(spark):
    content = [
        make_schedule_entry(team="10"),
        7,
        None,
        {"TEAM_ID": 10.0, "game_id": GAME},
        json.dumps(make_schedule_entry()),
        make_schedule_entry(team="n/a"),
    ]
    listings_df = listings.listing_rows(
        season_files(
            spark,
            make_season_file(content, "games_2009-10_Pre_Season.json"),
            make_season_file(json.dumps([make_schedule_entry()])[:-1]),
            make_season_file(make_schedule_entry()),
            make_season_file([make_schedule_entry()], "games_2024-25_Friendly.json"),
            make_season_file(
                [make_schedule_entry()], "games_2024-25_Playoffs.json.bak"
            ),
        )
    )
    assert rows(
        listings_df,
        "file_id",
        "row_pos",
        "season_label",
        "season_type",
        "game_id",
        "team_id",
    ) == [
        (1, 0, "2009-10", "Pre Season", GAME, 10),
        (1, 3, "2009-10", "Pre Season", None, None),
        (1, 5, "2009-10", "Pre Season", GAME, None),
    ]


def test_expected_games_use_preferred_file_format(spark):
    def make_columnar_json(*game_ids):
        return json.dumps({"GAME_ID": dict(enumerate(game_ids))})

    file_stem = "games_2024-25_Playoffs"
    games_df = listings.get_expected_games(
        season_files(
            spark,
            make_season_file("[{", f"{file_stem}.json", "broken"),
            make_season_file(
                make_columnar_json("hidden"), f"{file_stem}.jsonl", "broken"
            ),
            make_season_file(
                make_columnar_json("hidden"), f"{file_stem}_columnar.json", "lines"
            ),
            make_season_file(
                "\r\n".join(
                    [
                        make_columnar_json("a", "a", None),
                        "{",
                        json.dumps([make_schedule_entry()]),
                        make_columnar_json("b"),
                    ]
                ),
                f"{file_stem}.jsonl",
                "lines",
            ),
            make_season_file(
                make_columnar_json("c"), f"{file_stem}_columnar.json", "columns"
            ),
            make_season_file(
                [make_schedule_entry("d"), 5, make_schedule_entry("d")],
                f"{file_stem}.json",
                "rows",
            ),
        )
    )
    assert rows(games_df, "game_id", "folder", "file_form") == [
        ("a", "lines", ".jsonl"),
        ("b", "lines", ".jsonl"),
        ("c", "columns", "_columnar.json"),
        ("d", "rows", ".json"),
    ]


def test_game_metadata_comes_from_single_listing_row(spark):
    schedule = [
        make_schedule_entry(team=20, matchup=" BBB \t@ AAA"),
        make_schedule_entry(day="soon", matchup=None),
        make_schedule_entry(day="2025-01-06"),
    ]
    raw = make_raw_input(
        spark,
        make_box_score_line(
            entry(), entry(team=20), entry(team=30), entry(game="0042400101")
        ),
        schedule=schedule,
    )
    columns = (
        "game_type",
        "season_label",
        "game_date",
        "matchup_label",
        "home_away",
        "metadata_exact",
    )
    assert rows(raw.records(), "row_key", *columns) == [
        (0, "regular_season", "2024-25", None, "", "", True),
        (1, "regular_season", "2024-25", date(2025, 1, 5), "BBB @ AAA", "away", True),
        (2, "regular_season", "2024-25", date(2025, 1, 5), "BBB @ AAA", "away", False),
        (3, "playoffs", "", None, "", "", False),
    ]


def test_compare_fingerprints_reports_change_status(spark):
    values = {
        "source_game_id": GAME,
        "source_team_id": 10,
        "source_person_id": 1,
        "points": 4,
        "assists": 0,
    }
    values |= {
        "rebounds_total": 0,
        "minutes_played_seconds": 0,
        "player_status_comment": 'Bénch "🏀"',
    }
    expected_hash = hashlib.sha256(
        json.dumps(values, sort_keys=True, separators=(",", ":")).encode()
    ).hexdigest()
    body = make_box_score_line(
        entry(points=9),
        entry(points=4, steals=3, comment='Bénch "🏀"'),
        entry(2),
        entry(3),
        entry(4),
    )
    existing_facts = [
        make_fact(source_row_hash=expected_hash),
        make_fact(person=2, source_row_hash=expected_hash),
        make_fact(person=3),
    ]
    comparison_df = records.compare_fingerprints(
        box_scores.clean_lines(lines(spark, body)), star(spark, existing_facts).facts
    )
    assert rows(comparison_df, "source_person_id", "status") == [
        (1, "unchanged"),
        (2, "changed"),
        (3, "unknown"),
        (4, "new"),
    ]


@pytest.mark.parametrize("in_pieces", [False, True])
def test_exported_lines_round_trip_to_facts(
    spark, data_root, tmp_path, request, monkeypatch, in_pieces
):
    if in_pieces:
        request.getfixturevalue("small_windows")
        monkeypatch.setattr("hoopmart.ingest.export.ROWS_PER_PIECE", 7)
    star_view = Dataset(spark, str(data_root / "sf0.001")).star()
    exported_df = export_lines(star_view, str(tmp_path / "lines"))
    reloaded_df = box_scores.clean_lines(
        files.read_numbered_lines(spark, str(tmp_path / "lines"))
    )
    measures = [
        *COUNT_COLUMNS[1:],
        "greatest(minutes_played_seconds, 0)",
        "int(plus_minus_points)",
    ]
    comparison_exprs = [
        *STAT_LINE_KEY,
        *measures,
        *(f"double(coalesce({name}, 0))" for name in PERCENTAGE_COLUMNS),
    ]
    assert rows(reloaded_df, *comparison_exprs) == rows(
        star_view.facts, *comparison_exprs
    )

    for game in exported_df.collect():
        body = json.loads(game.body)
        assert list(body) == list(SOURCE_FIELD_NAMES.values())
        assert all(
            list(cells) == [str(key) for key in range(game.player_rows)]
            for cells in body.values()
        )
        assert all(None not in cells.values() for cells in body.values())
        assert (game.person_ids, game.minutes) == (
            list(body["personId"].values()),
            list(body["minutes"].values()),
        )
        sort_keys = list(zip(body["teamId"].values(), game.person_ids, strict=True))
        assert sort_keys == sorted(sort_keys)


def test_export_writes_gzip_and_result_reads_only_those_files(
    spark, data_root, tmp_path
):
    exported_df = export_lines(
        Dataset(spark, str(data_root / "sf0.001")).star(), str(tmp_path / "lines")
    )
    part_files = list(tmp_path.glob("lines/part-*"))
    bodies = [
        body.decode()
        for path in part_files
        for body in gzip.decompress(path.read_bytes()).splitlines()
    ]
    assert sorted(bodies) == rows(exported_df, "body") != []
    assert {path.rpartition("/")[2] for path in exported_df.inputFiles()} == {
        path.name for path in part_files
    }


def test_lines_are_numbered_across_files_and_splits(spark, tmp_path):
    input_lines = [f"line {number:03d}" for number in range(1, 201)]
    (tmp_path / "a.jsonl").write_text("\n".join(input_lines[:50]))
    (tmp_path / "b.jsonl").write_text("\n".join(input_lines[50:]))
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "300")
    session.conf.set("spark.sql.files.openCostInBytes", "0")
    assert rows(
        files.read_numbered_lines(session, str(tmp_path)), "line_id", "body"
    ) == list(enumerate(input_lines, 1))


def test_season_files_are_discovered_recursively(spark, tmp_path):
    for folder, game in (("b", OTHER_GAME), ("a/deep", GAME)):
        (tmp_path / folder).mkdir(parents=True)
        (tmp_path / folder / "games_2024-25_PlayIn.json").write_text(
            json.dumps([make_schedule_entry(game)], indent=2)
        )
    (tmp_path / "notes.txt").write_text("not a listing")
    listings_df = listings.listing_rows(files.read_season_files(spark, str(tmp_path)))
    assert rows(listings_df, "file_id", "season_type", "game_id") == [
        (1, "PlayIn", GAME),
        (2, "PlayIn", OTHER_GAME),
    ]


def test_empty_listing_file_still_takes_precedence_over_other_formats(spark, tmp_path):
    folder = tmp_path / "season lists"
    folder.mkdir()
    (folder / "games_2024-25_PlayIn.json").touch()
    for season_type in ("PlayIn", "Playoffs"):
        (folder / f"games_2024-25_{season_type}.jsonl").write_text(
            json.dumps({"GAME_ID": {"0": season_type}})
        )
    assert rows(
        listings.get_expected_games(files.read_season_files(spark, str(tmp_path))),
        "game_id",
    ) == ["Playoffs"]


def test_duplicate_json_key_does_not_drop_listing_rows(spark):
    body = '[{"GAME_ID": "a", "TEAM_ID": "7"}, 5, {"GAME_ID": "x", "GAME_ID": "b", "TEAM_ID": 8, "MATCHUP": null}]'
    season_files_df = season_files(spark, make_season_file(body))
    actual = rows(
        listings.listing_rows(season_files_df),
        "row_pos",
        "game_id",
        "team_id",
        "matchup",
    )
    assert actual == [(0, "a", 7, None), (2, "b", 8, None)]
    assert rows(listings.get_expected_games(season_files_df), "game_id") == ["a", "b"]


def test_flatten_keeps_shortest_of_numerically_equal_row_keys(spark):
    keys = ["001", "01", "00", "2", "02", "000000000003"]
    body = json.dumps(
        {"gameId": dict.fromkeys(keys, GAME), "comment": {key: key for key in keys}}
    )
    actual = rows(
        box_scores.flatten(lines(spark, body)), "row_key", "player_status_comment"
    )
    assert actual == [(0, "00"), (1, "01"), (2, "2"), (3, "000000000003")]
