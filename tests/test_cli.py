import json

import pytest

from hoopmart.cli import main
from hoopmart.cli.reading import REPORTS
from hoopmart.tables import CONFERENCES
from tests.builders import (
    GAME,
    OTHER_GAME,
    entry,
    make_box_score_line,
    make_schedule_entry,
    star,
)


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Provide a CLI runner that expands ``@`` to the raw file directory and returns the exit code and parsed output."""
    (tmp_path / "games.jsonl").write_text(
        make_box_score_line(
            entry(points=5, teamTricode="AAA"), entry(2, team=20, points=3)
        )
        + "\n"
    )
    (tmp_path / "later.jsonl").write_text(
        make_box_score_line(entry(game=OTHER_GAME, points=1, teamTricode="AAA")) + "\n"
    )
    (tmp_path / "conferences.csv").write_text("team_tricode,conference\nAAA,East\n")
    (tmp_path / "failed.txt").write_text(f"{OTHER_GAME}\n")
    (tmp_path / "listings").mkdir()
    schedule = [
        make_schedule_entry(day="2024-11-01"),
        make_schedule_entry(OTHER_GAME, day="2024-11-02"),
    ]
    (tmp_path / "listings/games_2024-25_Regular_Season.json").write_text(
        json.dumps(schedule)
    )

    def run_command(command):
        exit_code = main(
            [arg.replace("@", f"{tmp_path}/") for arg in command.split()], spark
        )
        return exit_code, [
            json.loads(line) for line in capsys.readouterr().out.splitlines()
        ]

    return run_command


def test_batch_pipeline_end_to_end(run):
    assert run("load --lines @games.jsonl --dry-run")[1][0]["row_count"] == 2
    assert (
        run("write-listings --listings @listings --output @archive --season 2024-25")[
            1
        ][-1]["unique_games"]
        == 2
    )
    expected_counts = {"agg_team_game_totals": 2, "agg_player_season_totals": 2}
    assert run(
        "recurring-batch --lines @games.jsonl --listings @archive --warehouse @w --layout star"
    ) == (0, [expected_counts])

    assert run("nightly --listings @listings --warehouse @w --dry-run")[1][0][
        "new_game_ids_preview"
    ] == [OTHER_GAME]
    assert (
        run("nightly --lines @later.jsonl --listings @listings --warehouse @w")[1][0][
            "streamed_events"
        ]
        == 1
    )
    _, summaries = run(
        "refresh-summaries --warehouse @w --incremental --documents --validate"
    )
    assert [summary["total_points"] for summary in summaries] == [9, 9]

    _, (team,) = run("report team --team 10 --warehouse @w")
    assert (team["games_count"], team["total_points"]) == (2, 6)
    _, (standing,) = run(
        "report conference-standings --conferences @conferences.csv --warehouse @w"
    )
    assert (standing["tricode"], standing["wins"]) == ("AAA", 1)
    _, (inserted,) = run("changes dim_game --warehouse @w --since 1")
    assert (inserted["source_game_id"], inserted["change"], inserted["version"]) == (
        OTHER_GAME,
        "inserted",
        2,
    )
    assert run("bucket --warehouse @w --buckets 2") == (
        0,
        [{"buckets": 2, "seasons": ["24"]}],
    )
    assert run("report seasons --layout bucketed --warehouse @w") == run(
        "report seasons --warehouse @w"
    )
    assert run("export --warehouse @w --output @exported") == (0, [])
    assert run("status --lines @exported --listings @listings")[0] == 0


def test_streaming_pipeline_end_to_end(run):
    _, (publish_report,) = run(
        "publish --lines @games.jsonl --listings @listings --warehouse @w --topic @topic --start-event 1"
    )
    assert (publish_report["sent"], publish_report["last_event_number"]) == (1, 2)
    _, (counters,) = run(
        "consume --topic @topic --warehouse @w --layout document --batch-size 10"
    )
    final_state = {"first_offset": 0, "last_offset": 0, "stop_reason": "idle"}
    assert counters == {
        "document": {
            "consumed": 1,
            "loaded": 1,
            "invalid": 0,
            "failed": 0,
            "flushes": 1,
            **final_state,
        }
    }
    assert (
        run("screen --topic @topic --output @job --allowed-delay 60")[1][0]["on_time"]
        == 1
    )
    _, (limited_run,) = run(
        "consume --topic placed:@job/screened --warehouse @w --layout star --group g --limit 1"
    )
    assert (limited_run["star"]["loaded"], limited_run["star"]["stop_reason"]) == (
        1,
        "limit",
    )
    _, (team_totals,) = run("live team-game-totals --topic @topic --output @totals")
    assert (team_totals["game_team_key"], team_totals["team_points"]) == (
        f"{GAME}:20",
        3,
    )


def test_download_tracking_commands(run):
    input_args = "--lines @games.jsonl --listings @listings"
    assert run(f"status {input_args}")[0] == 2
    assert run(f"manifest {input_args} --output @books") == (0, [])
    _, (game,) = run(f"download-plan {input_args} --failed @failed.txt --output @books")
    assert (game["game_id"], game["failed_before"]) == (OTHER_GAME, True)
    assert run(f"download {input_args} --output @archive") == (
        0,
        [{"written": 1, "skipped": 0, "failed": 1}],
    )


def test_report_on_adopted_dataset_matches_direct_query(run, data_root):
    run(f"adopt --dataset {data_root}/sf0.001 --warehouse @w")
    _, report_rows = run("report seasons --warehouse @w")
    _, query_rows = run(f"query seasons_overview --dataset {data_root}/sf0.001")
    assert report_rows
    assert report_rows == sorted(
        query_rows, key=lambda season: season["season_label"], reverse=True
    )


def test_every_report_includes_its_sort_columns(spark):
    for report in REPORTS.values():
        report_df = report.compute(
            star(spark), *[CONFERENCES.empty(spark)] * report.needs_conferences
        )
        assert {sort_key.split()[0] for sort_key in report.order.split(", ")} <= set(
            report_df.columns
        )


def test_dashboard_is_not_ready_before_first_read(run):
    _, (payload,) = run(
        "dashboard-payload --topic @changes --output @board --conferences @conferences.csv --no-read"
    )
    assert (payload["ready"], payload["last_update_ts"], payload["top_scorers"]) == (
        False,
        None,
        [],
    )


@pytest.mark.parametrize(
    "text",
    [
        "load --warehouse @w",
        "load --lines @games.jsonl",
        "publish --dataset @ --warehouse @w --topic @t --start-event -1",
        "consume --topic @t --warehouse @w --batch-size 0",
        "consume --topic @t --warehouse @w --idle-polls 0",
        "status --dataset @ --season 2024-26",
        "report seasons --layout bucketed --warehouse @w",
        "report seasons --team 1 --warehouse @w",
    ],
)
def test_rejects_invalid_options(run, text):
    with pytest.raises(SystemExit) as exc_info:
        run(text)
    assert exc_info.value.code == 2
