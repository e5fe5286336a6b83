from datetime import date, timedelta

import pytest

from hoopmart.reports import alumni, playoffs, seasons, teams
from hoopmart.sources.dataset import Dataset
from tests.builders import (
    make_fact,
    game_row,
    player_row,
    rows,
    make_game_facts,
    star,
    team_row,
    make_df_from_tuples,
)
from tests.execution import get_executed_plan, without_broadcasts


def make_season(spark, scores, game_type="regular_season", team_ids=range(1, 10)):
    """Build a star schema for one season, with one game per day in the order given."""
    games = [
        game_row(game, game_type, day=date(2025, 1, 1) + timedelta(day))
        for day, game in enumerate(scores)
    ]
    facts = [
        row for game, points in scores.items() for row in make_game_facts(game, points)
    ]
    return star(spark, facts, games, map(team_row, team_ids))


@pytest.fixture
def conferences(spark):
    members = [(f"T{team}", "East" if team <= 5 else "West") for team in range(1, 9)]
    return make_df_from_tuples(
        spark, members, team_tricode="string", conference="string"
    )


def test_standings_count_only_two_team_games_by_default(spark):
    season = make_season(
        spark,
        {
            "a": {1: 10, 2: 8},
            "b": {1: 5, 2: 5},
            "c": {2: 9, 99: 1},
            "d": {1: 1, 2: 2, 3: 3},
            "e": {3: 7},
        },
    )
    columns = ("standing", "source_team_id", "record", "points_for", "points_against")
    assert rows(seasons.season_standings(season), *columns) == [
        (1, 1, "1-0", 7.5, 6.5),
        (2, 2, "1-1", 7.33, 5.33),
    ]
    assert rows(
        seasons.season_standings(season, every_opponent=True), *columns[:3]
    ) == [
        (1, 3, "2-0"),
        (2, 2, "2-2"),
        (3, 1, "1-2"),
    ]


def test_tied_finals_game_counts_for_titles_but_not_title_seasons(spark):
    scores = {f"004240040{game}": {1: 90 + game, 2: 91} for game in range(1, 5)}
    assert rows(teams.count_titles(make_season(spark, scores, "playoffs"))) == [(1, 1)]
    assert rows(teams.get_title_seasons(make_season(spark, scores, "playoffs"))) == []
    three_team_finals = make_season(
        spark, {**scores, "0042400405": {1: 9, 2: 1, 3: 1}}, "playoffs"
    )
    assert rows(teams.get_title_seasons(three_team_finals)) == [(1, "2024-25", 5)]


def test_leaders_distinguish_same_name_players_and_count_games_once_per_tricode(spark):
    facts = [
        make_fact("a", 1, 1, points=4),
        make_fact("a", 2, 1, points=6),
        make_fact("a", 1, 2, points=5),
        make_fact("b", 1, 2, points=5),
    ]
    known_teams = [team_row(1), team_row(2, team_tricode="T1"), team_row(3)]
    players = [player_row(2, display_name="Kim"), player_row(1, display_name="Kim")]
    season = star(
        spark,
        [*facts, make_fact("a", 3, 7, points=50)],
        [game_row("a"), game_row("b")],
        known_teams,
        players,
    )
    scorers = seasons.season_leaders(season).filter("category = 'points'")
    assert rows(scorers, "leader_rank", "source_person_id", "total", "per_game") == [
        (1, 1, 10, 10.0),
        (2, 2, 10, 5.0),
    ]
    assert rows(teams.teams_overview(season), "source_team_id", "top_scorer") == [
        (1, "Kim"),
        (2, "Kim"),
        (3, "No data"),
    ]


def test_playoff_rounds_are_inferred_backwards_from_the_finals(spark, conferences):
    matchups = [(1, 5), (1, 4), (2, 3), (6, 8), (1, 2), (6, 7), (8, 9), (6, 1)]
    scores = {
        f"004240000{game}": {winner: 2, loser: 1}
        for game, (winner, loser) in enumerate(matchups)
    }
    bracket = playoffs.playoff_bracket(
        make_season(spark, scores, "playoffs"), conferences
    )
    assert rows(
        bracket,
        "round_num",
        "series_key",
        "side",
        "column_num",
        "slot",
        "playoffs_complete",
    ) == [
        (1, "1-5", "right", 3, 1, False),
        (1, "8-9", "left", 1, 1, False),
        (2, "1-4", "right", 2, 1, False),
        (2, "2-3", "right", 2, 2, False),
        (2, "6-8", "left", 2, 1, False),
        (3, "1-2", "right", 1, 1, False),
        (3, "6-7", "left", 3, 1, False),
        (4, "1-6", "finals", 1, 1, False),
    ]


def test_round_from_game_id_is_overridden_only_when_season_needs_inference(
    spark, conferences
):
    numbered = {"0042400101": {1: 2, 6: 1}}
    columns = ("series_key", "round_num", "inferred")
    assert rows(
        playoffs.compute_playoff_rounds(
            make_season(spark, numbered, "playoffs"), conferences
        ),
        *columns,
    ) == [("004240010", 1, False)]
    mixed = make_season(spark, {**numbered, "0042400001": {2: 1, 3: 1}}, "playoffs")
    assert rows(playoffs.compute_playoff_rounds(mixed, conferences), *columns) == [
        ("004240010", 4, True),
        ("2-3", 1, True),
    ]


def test_invalid_series_and_invalid_last_game_produce_no_rows(spark):
    scores = {
        "0042400101": {1: 2, 2: 1},
        "0042400102": {1: 2, 3: 1},
        "0042400201": {1: 3, 2: 3, 99: 9},
    }
    assert rows(
        playoffs.playoff_series(make_season(spark, scores, "playoffs")),
        "series_key",
        "team_one_wins",
    ) == [("004240020", 0)]
    assert rows(
        playoffs.playoff_winner(make_season(spark, scores, "playoffs")),
        "source_team_id",
    ) == [1]
    assert (
        rows(
            playoffs.playoff_winner(
                make_season(spark, {**scores, "0042400401": {1: 5}}, "playoffs")
            )
        )
        == []
    )


def test_alumni_are_credited_to_every_team_they_represented(spark):
    facts = [
        make_fact("a", 1, 7, points=3),
        make_fact("b", 2, 7, points=4),
        make_fact("b", 2, 8, points=1),
        make_fact("unknown", 3, 7),
    ]
    season = star(
        spark,
        facts,
        [game_row("a"), game_row("b")],
        map(team_row, (1, 2, 3)),
        map(player_row, (7, 8)),
    )
    totals = rows(
        alumni.compute_team_game_totals(season),
        "source_game_id",
        "source_team_id",
        "total_points",
    )
    assert totals == [("a", 1, 3), ("a", 2, 3), ("b", 1, 4), ("b", 2, 5)]


def test_team_or_season_filter_returns_matching_row_of_full_report(spark, data_root):
    data = Dataset(spark, str(data_root / "sf0.001"))
    team = max(
        teams.team_detail(data.star()).collect(),
        key=lambda row: (row.titles, row.games_count),
    )
    assert teams.team_detail(data.star(), team.source_team_id).collect() == [team]
    assert teams.team_detail(data.star(), -1).collect() == []
    season = seasons.season_detail(data.star(), data.conferences()).first()
    assert seasons.season_detail(
        data.star(), data.conferences(), season.season_label
    ).collect() == [season]
    assert (
        seasons.season_detail(data.star(), data.conferences(), "no ' such").collect()
        == []
    )


def test_alumni_totals_emit_one_partial_aggregate_per_game_and_team(spark):
    session = without_broadcasts(spark)
    games = [f"g{game}" for game in range(40)]
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    facts = [
        make_fact(game, (i + person) % 4, person, points=1)
        for i, game in enumerate(games)
        for person in range(16)
    ]
    season = star(
        session,
        facts,
        map(game_row, games),
        map(team_row, range(4)),
        map(player_row, range(16)),
    )
    totals_df = alumni.compute_team_game_totals(season)
    assert [
        node.metric("numOutputRows")
        for node in get_executed_plan(totals_df).find("HashAggregate")[:2]
    ] == [160, 160]
    assert rows(totals_df, "total_points") == [16] * 160
