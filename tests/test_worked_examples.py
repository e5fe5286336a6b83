"""Test how reports handle ties, nulls and boundary cases against hand-computed expected rows."""

from datetime import date

from hoopmart.analytics import careers, matchups, overviews
from hoopmart.layouts.documents import build_star_view
from hoopmart.reports import alumni, seasons, teams
from hoopmart.tables import DOCUMENTS
from tests.builders import (
    make_fact,
    make_df,
    game_row,
    player_row,
    rows,
    make_game_facts,
    star,
    team_row,
)


def make_document(doc_id, game_id, team_id, person=1, points=0, **overrides):
    nested_fields = {
        "team": team_row(team_id),
        "player": {"source_person_id": person},
        "stats": {"points": points},
    }
    return {"doc_id": doc_id, **game_row(game_id), **nested_fields, **overrides}


def test_document_standings_keep_latest_duplicate_and_skip_null_keys(spark):
    documents = [
        make_document(1, "a", 1, points=99),
        make_document(2, "a", 1, points=4),
        make_document(3, "a", 2, points=5),
        make_document(4, "a", 2, person=2, stats=None),
        make_document(5, "a", 1, points=50, player=None),
    ]
    standings_df = seasons.season_standings(
        build_star_view(make_df(spark, DOCUMENTS, documents))
    )
    assert rows(standings_df, "standing", "source_team_id", "record", "points_for") == [
        (1, 2, "1-0", 5),
        (2, 1, "0-1", 4),
    ]


def test_team_name_history_distinguishes_spelling_variants(spark):
    documents = [
        *(make_document(doc_id, "a", 1) for doc_id in (1, 2)),
        make_document(3, "b", 1, game_date=date(2023, 12, 31)),
        make_document(4, None, 1, game_date=None)
        | {"team": team_row(1, team_name="owls", team_city=None)},
        make_document(5, "c", 1, game_type="playoffs"),
        make_document(6, "d", None),
    ]
    assert rows(teams.get_team_name_history(make_df(spark, DOCUMENTS, documents))) == [
        (1, "T1", "", "owls", [], 0),
        (1, "T1", "City 1", "Owls", [2023, 2025], 2),
    ]


def test_head_to_head_counts_draws_and_all_opponents_in_three_team_game(spark):
    facts = [
        *make_game_facts("a", {1: 5, 2: 5, 3: 1}),
        *make_game_facts("b", {1: 9}),
        *make_game_facts("c", {1: 1, 2: 0}),
    ]
    games = [game_row("a", game_type=None), game_row("b"), game_row("c", season=" ")]
    matchups_df = matchups.head_to_head(star(spark, facts, games))
    assert rows(matchups_df.select("season_label", "game_type").distinct()) == [
        ("2024-25", "unknown")
    ]
    assert rows(matchups_df.drop("season_label", "game_type")) == [
        (1, 2, 0, 0, 1, 5, 5),
        (1, 3, 1, 0, 0, 5, 1),
        (2, 1, 0, 0, 1, 5, 5),
        (2, 3, 1, 0, 0, 5, 1),
        (3, 1, 0, 1, 0, 1, 5),
        (3, 2, 0, 1, 0, 1, 5),
    ]


def test_strength_ratings_of_two_teams_differ_by_mean_margin(spark):
    facts = [
        *make_game_facts("a", {1: 10, 2: 2}),
        *make_game_facts("b", {1: 7, 2: 7}),
        *make_game_facts("c", {1: 0, 2: 50, 3: 1}),
    ]
    ratings_df = matchups.strength_ratings(star(spark, facts, map(game_row, "abc")))
    assert rows(ratings_df.drop("season_label")) == [
        (1, 2, 4.0, 102.0),
        (2, 2, -4.0, 98.0),
    ]


def test_calendar_rollup_counts_distinct_ids_at_every_level(spark):
    facts = [
        make_fact(
            "a",
            position_code="G",
            points=2,
            field_goals_made=1,
            field_goals_attempted=4,
        ),
        make_fact("a", person=2, position_code=None, points=1),
        make_fact(
            "b",
            position_code="F-C",
            points=6,
            field_goals_made=3,
            field_goals_attempted=4,
        ),
        make_fact("c", points=50),
    ]
    games = [
        game_row("a", day=date(2025, 3, 31)),
        game_row("b", day=date(2025, 4, 1)),
        game_row("c", day=None),
    ]
    assert rows(overviews.calendar_position_rollup(star(spark, facts, games))) == [
        (0, 0, "ALL", 3, 2, 2, 9, 0.5),
        (2025, 0, "ALL", 3, 2, 2, 9, 0.5),
        (2025, 1, "ALL", 2, 1, 2, 3, 0.25),
        (2025, 1, "Backcourt", 1, 1, 1, 2, 0.25),
        (2025, 1, "Unknown", 1, 1, 1, 1, None),
        (2025, 2, "ALL", 1, 1, 1, 6, 0.75),
        (2025, 2, "Hybrid", 1, 1, 1, 6, 0.75),
    ]


def test_rolling_form_uses_last_five_games_played_and_stints_include_zero_minute_games(
    spark,
):
    day_by_game = {"a": 1, "b": 1, "c": 2, "d": 4, "e": 5, "f": 9, "g": 10}
    team_by_game = {"a": 1, "b": 1, "c": 2, "d": 1, "e": 1, "f": 1, "g": 1}
    facts = [
        make_fact(
            game_id,
            team_id,
            points=day_by_game[game_id],
            minutes_played_seconds=0 if game_id == "c" else 60,
        )
        for game_id, team_id in team_by_game.items()
    ]
    games = [
        game_row(
            game_id,
            "preseason" if game_id == "g" else "playoffs",
            day=date(2025, 1, day_by_game[game_id]),
        )
        for game_id in day_by_game
    ]
    star_schema = star(
        spark,
        [*facts, make_fact("undated", 3)],
        [*games, game_row("undated", day=None)],
    )
    assert rows(
        careers.rolling_form(star_schema),
        "game_number",
        "career_points",
        "form_points",
        "rest_days",
    ) == [
        (1, 1, 1.0, None),
        (2, 2, 1.0, 0),
        (3, 6, 2.0, 3),
        (4, 11, 2.75, 1),
        (5, 20, 4.0, 4),
        (6, 30, 5.8, 1),
    ]
    assert rows(
        careers.team_stints(star_schema),
        "stint_num",
        "source_team_id",
        "games",
        "total_points",
        "is_current",
    ) == [
        (1, 1, 2, 2, False),
        (2, 2, 1, 2, False),
        (3, 1, 3, 18, True),
    ]


def test_other_teams_returns_teams_without_known_regular_season_game(spark):
    facts = [
        make_fact("a", 1),
        make_fact("b", 1),
        make_fact("b", 2),
        make_fact("unknown", 3),
    ]
    team_rows = [
        *map(team_row, (1, 2)),
        team_row(3, team_name=" "),
        team_row(4, team_city="owl", team_name=" Night Owls"),
    ]
    assert rows(
        teams.other_teams(
            star(
                spark, facts, [game_row("a"), game_row("b", game_type=None)], team_rows
            )
        )
    ) == [
        (2, "T2", "City 2 Owls", 3),
        (3, "T3", "City 3", 3),
        (4, "T4", "Night Owls", 3),
    ]


def test_missing_season_games_handles_unknown_teams_and_missing_facts(spark):
    games = [
        game_row("a", season="\u00a0", home_team_id=1, away_team_id=99),
        game_row("b", season=None, day=None),
        game_row("c", "playoffs", season=""),
        game_row("d"),
    ]
    star_schema = star(
        spark, [make_fact("a", 1, 7), make_fact("a", 99, 7)], games, [team_row(1)]
    )
    assert rows(seasons.missing_season_games(star_schema)) == [
        ("a", date(2025, 1, 5), "T1", "?", 2, 1, 2),
        ("b", None, "?", "?", 0, 0, 2),
    ]


def test_alumni_reports_attribute_full_player_totals_to_every_team_played_for(spark):
    facts = [
        make_fact("a", 1, points=1),
        make_fact("b", 2, points=0),
        make_fact("c", 99, points=1),
        make_fact("unknown", 3, points=50),
    ]
    facts += [make_fact("a", 1, person_id, points=2) for person_id in range(2, 13)]
    games = [
        game_row("a", season=""),
        game_row("b", season=None),
        game_row("c", season=""),
    ]
    star_schema = star(
        spark, facts, games, map(team_row, (1, 2, 3)), map(player_row, range(1, 12))
    )
    player_totals_df = alumni.compute_player_season_totals(star_schema).filter(
        "source_person_id = 1"
    )
    assert rows(
        player_totals_df, "season_label", "source_team_id", "games_played", "avg_points"
    ) == [
        ("", 1, 2, 1.0),
        ("", 2, 2, 1.0),
    ]
    assert rows(
        alumni.team_top_scorers(star_schema),
        "source_team_id",
        "scorer_rank",
        "source_person_id",
        "avg_points",
    ) == [
        (1, 1, 1, 0.67),
        *((1, person_id, person_id, 2.0) for person_id in range(2, 11)),
        (2, 1, 1, 0.67),
    ]
