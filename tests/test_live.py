import json
import random

import pyarrow.parquet as pq
import pytest
from hoopmart.sources.topics import FolderTopic
from hoopmart.streaming import totals
from hoopmart.streaming.corrections import CorrectedTotals, Scoreboard
from hoopmart.streaming.dashboard import (
    PLAYER_LEADERBOARD,
    TEAM_LEADERBOARD,
    Dashboard,
    DashboardState,
    LiveLeaderboard,
)
from hoopmart.streaming.totals import RunningTotals
from hoopmart.tables import CHANGELOG
from tests.builders import (
    GAME,
    OTHER_GAME,
    append_topic_file,
    event,
    make_payload,
    rows,
    make_df_from_tuples,
)
from tests.execution import remove_last_commit


@pytest.fixture
def topic(spark, tmp_path):
    return FolderTopic(spark, str(tmp_path / "topic"))


def test_corrections_reduce_totals_and_change_leader(topic, tmp_path):
    initial_messages = {
        1: event(make_payload(points=9, home_away="home")),
        2: event(make_payload(2, team=20, points=7, home_away="away")),
        3: event(make_payload(game=OTHER_GAME, points=1, home_away="home")),
    }
    for messages in (
        initial_messages,
        {
            4: event(make_payload(points=4, home_away="home")),
            5: event(make_payload(points=None)),
        },
    ):
        append_topic_file(topic, messages)
        corrected_totals = CorrectedTotals(topic, str(tmp_path / "totals")).run()
        scoreboard = Scoreboard(topic, str(tmp_path / "scores")).run()
    assert rows(corrected_totals.result()) == [
        (10, 2, 2, 5, 0, 0, 1, 9),
        (20, 1, 1, 7, 0, 0, 0, 0),
    ]
    assert rows(scoreboard.result()) == [
        (GAME, 10, 20, 4, 7, "away", 2),
        (OTHER_GAME, 10, None, 1, None, None, 1),
    ]


def test_running_totals_changelog_updates_dashboard(spark, topic, tmp_path):
    changelog = FolderTopic(spark, str(tmp_path / "changelog"), CHANGELOG)
    dashboard = DashboardState(changelog, str(tmp_path / "dashboard"))
    initial_messages = {
        1: event(make_payload(points=3, team_name="Owls")),
        2: event(make_payload(team=20, points=1)),
    }
    for messages in (
        initial_messages,
        {3: event(make_payload(points=3, team_name=None))},
    ):
        append_topic_file(topic, messages)
        RunningTotals(
            totals.TEAM_TOTALS, topic, str(tmp_path / "totals"), changelog=changelog
        ).run()
        dashboard.run()
    assert rows(changelog.read(), "msg_offset", "msg_key") == [
        (0, "10"),
        (0, "20"),
        (1, "10"),
    ]
    assert rows(
        dashboard.result(), "entity_id", "name", "games_seen", "total_points"
    ) == [
        (10, "Owls", 1, 6),
        (20, "", 1, 1),
    ]


def test_dashboard_skips_invalid_updates(spark, tmp_path):
    changelog = FolderTopic(spark, str(tmp_path / "changelog"), CHANGELOG)
    updates = [
        {"SOURCE_PERSON_ID": 1, "DISPLAY_NAME": "Ana", "TOTAL_POINTS": 5},
        {
            "ROW": {
                "SOURCE_PERSON_ID": "1",
                "TOTAL_POINTS": None,
                "PLAYER_ROWS_SEEN": 2,
                "GAMES_SEEN": 9,
            }
        },
        {"SOURCE_PERSON_ID": None, "ROW": {"SOURCE_PERSON_ID": 1, "TOTAL_POINTS": 99}},
        {"SOURCE_PERSON_ID": 1.0},
        {"SOURCE_PERSON_ID": "n/a"},
        {"source_person_id": 1},
        {"SOURCE_TEAM_ID": 1},
    ]
    append_topic_file(
        changelog,
        {
            **dict(enumerate(map(json.dumps, updates))),
            8: None,
            9: '{"SOURCE_PERSON_ID": 1',
        },
        topic="PLAYER_STREAM_TOTALS",
    )
    append_topic_file(changelog, {1: json.dumps({"SOURCE_TEAM_ID": 1})}, topic="OTHER")
    state_df = DashboardState(changelog, str(tmp_path / "dashboard")).run().result()
    assert rows(state_df) == [("player", 1, None, None, None, None, 2, 0, 0, 0, None)]


def test_exact_distinct_counts_read_each_message_once_and_keep_one_state_row_per_value(
    topic, tmp_path
):
    payloads = [
        make_payload(),
        make_payload(2),
        make_payload(game=OTHER_GAME),
        make_payload(game=None),
        make_payload(team=20),
    ]
    append_topic_file(topic, dict(enumerate(map(event, payloads))))
    job = RunningTotals(totals.TEAM_TOTALS, topic, str(tmp_path / "job"))
    query = job.start()
    query.awaitTermination()
    (progress,), team_count, team_game_count = query.recentProgress, 2, 3
    assert progress.numInputRows == len(payloads)
    assert [state.numRowsTotal for state in progress.stateOperators] == [
        team_count + team_game_count
    ]
    assert rows(job.result(), "source_team_id", "games_seen") == [(10, 2), (20, 1)]


def test_sketches_recover_from_checkpoint(topic, tmp_path):
    job = RunningTotals(totals.TEAM_REACH, topic, str(tmp_path / "job"))
    append_topic_file(topic, {1: event(), 2: event(make_payload(2))})
    job.run()
    remove_last_commit(tmp_path / "job")
    append_topic_file(
        topic,
        {
            3: event(make_payload(2, game=OTHER_GAME)),
            4: event(make_payload(3, game=None)),
        },
    )
    assert rows(job.run().result()) == [(10, 4, 2, 3)]


def test_ingest_windows_are_hour_aligned_and_round_delays_down(topic, tmp_path):
    def make_event_at(event_id, ingest_time, **envelope):
        return event(
            event_id=event_id, ingested_at_utc=f"2025-01-05T{ingest_time}Z", **envelope
        )

    producer_trace = {"trace": {"producer_name": "p"}}
    messages = [
        make_event_at("a", "11:00:00"),
        make_event_at("a", "11:59:59"),
        make_event_at("a", "12:00:00"),
        make_event_at("b", "12:00:02", **producer_trace),
    ]
    append_topic_file(
        topic,
        dict(
            enumerate(
                [
                    *messages,
                    make_event_at(None, "11:00:00"),
                    make_event_at("c", "25:00:00"),
                ]
            )
        ),
    )
    windows_df = (
        RunningTotals(totals.INGEST_WINDOWS, topic, str(tmp_path / "job"))
        .run()
        .result()
    )
    assert rows(
        windows_df, "unix_seconds(window_start) DIV 3600 % 24", *windows_df.columns[1:]
    ) == [
        (11, "", 2, 1, 1, 3600),
        (12, "", 1, 1, 0, 0),
        (12, "p", 1, 1, 0, -2),
    ]


@pytest.fixture
def conferences(spark):
    return make_df_from_tuples(
        spark,
        [("AAA", "East"), ("BBB", "West")],
        team_tricode="string",
        conference="string",
    )


def test_live_leaderboard_counts_replayed_events_and_uses_latest_team(
    topic, conferences, tmp_path
):
    stat_lines = [
        (1, "AAA", 3),
        (1, "AAA", 3),
        (2, "AAA", 9),
        (2, "aaa", 0),
        (3, "XXX", 5),
        (3, " BBB", 1),
    ]
    messages = (
        event(make_payload(person, team_tricode=tricode, points=points))
        for person, tricode, points in stat_lines
    )
    append_topic_file(topic, dict(enumerate(messages)))
    leaders_df = (
        LiveLeaderboard(PLAYER_LEADERBOARD, conferences, topic, str(tmp_path / "job"))
        .run()
        .result()
    )
    assert rows(leaders_df.filter("category = 'points'").drop("category")) == [
        (1, 1, "", "AAA", 6),
        (2, 3, "", " BBB", 6),
    ]


def test_dashboard_payload_is_ready_after_reading_topics_and_includes_all_leaderboards(
    spark, conferences, tmp_path
):
    def make_updates(field_names, *records):
        return {
            offset: json.dumps(dict(zip(field_names.split(), record, strict=True)))
            for offset, record in enumerate(records)
        }

    changelog = FolderTopic(spark, str(tmp_path / "changelog"), CHANGELOG)
    job = Dashboard(conferences, changelog, str(tmp_path / "job"))
    assert rows(job.result()) == [(False, None, [], [], [], [])]
    assert rows(job.run().result()) == [(True, None, [], [], [], [])]

    teams = [
        (1, "AAA ", "Owls", 8, 1),
        (2, "BBB", "Owls", 0, 1),
        (3, "BBB", "Elks", 8, 1),
        (4, "bbb", "Guests", 1, 99),
    ]
    field_names = "SOURCE_TEAM_ID TEAM_TRICODE TEAM_NAME GAMES_SEEN TOTAL_POINTS"
    append_topic_file(
        changelog, make_updates(field_names, *teams), topic="TEAM_STREAM_TOTALS"
    )
    players = [
        (person, name, " AAA", 5, person)
        for person, name in enumerate(["b", "a", None, "a", "Z", "c"], 1)
    ]
    field_names = (
        "SOURCE_PERSON_ID DISPLAY_NAME TEAM_TRICODE TOTAL_POINTS TOTAL_ASSISTS"
    )
    append_topic_file(
        changelog,
        make_updates(field_names, *players, (7, "x", None, 99, 99)),
        topic="PLAYER_STREAM_TOTALS",
    )
    (payload,) = job.run().result().collect()
    assert payload.ready and payload.last_update_ts
    team_leaderboard = [
        (team.source_team_id, team.team_tricode, team.points_per_game)
        for team in payload.team_leaderboard
    ]
    assert team_leaderboard == [(3, "BBB", 0.13), (1, "AAA", 0.13), (2, "BBB", 0.0)]
    assert [player.source_person_id for player in payload.top_scorers] == [
        3,
        5,
        2,
        4,
        1,
    ]
    assert tuple(payload.top_assists[0]) == (6, "c", " AAA", 5, 6, 0, 0)
    assert rows(
        job.board(TEAM_LEADERBOARD, conferences), "board_rank", "source_team_id"
    ) == [(1, 3), (2, 1), (3, 2)]
    top_ranked_df = job.board(PLAYER_LEADERBOARD, conferences).filter("leader_rank = 1")
    assert rows(top_ranked_df, "category", "source_person_id") == [
        ("assists", 6),
        ("points", 3),
        ("rebounds", 3),
    ]
