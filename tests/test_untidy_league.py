"""Compare reports with their reference SQL on a random league with many ties, missing values and incomplete series."""

import random
from datetime import date

import pyarrow.parquet as pq
import pytest

from hoopmart import tables
from hoopmart.queries import analytics, reports, summaries
from tests.builders import make_arrow_table, make_fact, game_row, player_row, team_row
from tests.comparison import assert_matches_reference_sql


def generate_game(rng: random.Random, game_number: int) -> dict:
    """Generate a game in one of 20 seasons. Depending on the season, all, some or no playoff IDs encode the round."""
    year = rng.randrange(20)
    season = rng.choice([f"20{year:02d}"] * 20 + [None, "", "\t"])
    game_date = rng.choice(
        [None, *(date(2000 + year, month, 1) for month in range(1, 8))]
    )
    if rng.random() < 0.4:
        game_type = rng.choice(["regular_season"] * 8 + [None, "preseason"])
        return game_row(
            f"002{game_number:07d}",
            game_type,
            season,
            game_date,
            home_team_id=rng.choice([None, 1, 99]),
        )
    playoff_round = rng.choice(["0", "12344", "0014"][year % 3])
    return game_row(
        f"004{year:02d}00{playoff_round}{rng.randrange(10)}{game_number}",
        "playoffs",
        season,
        game_date,
    )


@pytest.fixture(scope="module")
def league(spark, tmp_path_factory):
    rng = random.Random(11)
    games = [generate_game(rng, game_number) for game_number in range(1200)]
    facts = [
        make_fact(
            game_id,
            team_id,
            person_id,
            points=rng.randint(-1, 3),
            assists=rng.randrange(2),
        )
        for game_id in [*(game["source_game_id"] for game in games), "unknown"]
        for team_id in rng.sample(range(10), rng.choice([0, 1, 3] + [2] * 12))
        for person_id in rng.sample(range(25), 2)
    ]
    rows_by_table = {
        tables.FACTS: facts,
        tables.DIM_GAME: games,
        tables.DIM_TEAM: [
            team_row(team_id, team_tricode=f"T{min(team_id, 7)}", team_city="")
            for team_id in [*range(9), 50]
        ],
        tables.DIM_PLAYER: [
            player_row(person_id, display_name=rng.choice("aZé🏀ｚ"))
            for person_id in range(22)
        ],
        tables.CONFERENCES: [
            {"team_tricode": f"T{team_id}", "conference": ("East", "West")[team_id % 2]}
            for team_id in range(1, 8)
        ],
    }
    data_dir = tmp_path_factory.mktemp("league")
    for table, rows in rows_by_table.items():
        pq.write_table(
            make_arrow_table(table, rows), data_dir / f"{table.name}.parquet"
        )
    return str(data_dir)


@pytest.mark.parametrize(
    "query",
    [
        summaries.player_season_totals,
        reports.teams_overview,
        reports.other_teams,
        reports.team_detail,
        reports.season_detail,
        reports.conference_standings,
        reports.missing_season_games,
        reports.infer_playoff_rounds,
        reports.playoff_bracket,
        reports.graph_player_season_totals,
        reports.graph_team_top_scorers,
        analytics.team_strength_ratings,
        analytics.player_team_stints,
    ],
)
def test_report_matches_reference_sql(spark, league, query):
    result = query(spark, league).toArrow()
    assert result.num_rows > 0
    assert_matches_reference_sql(result, query.__name__, league)
