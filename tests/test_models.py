"""Test the models against held-out data, baselines and exact nearest-neighbor search."""

import json
from datetime import date

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.regression import LinearRegressionModel

from hoopmart.models import home_win, player_points, positions, profiles
from hoopmart.models.training import compute_trailing_sums
from hoopmart.sources.dataset import Dataset
from hoopmart.storage.store import TableStore
from tests.builders import (
    make_fact,
    game_row,
    player_row,
    rows,
    make_game_facts,
    star,
    make_df_from_tuples,
)


@pytest.fixture(scope="module")
def stored(spark, data_root):
    return Dataset(spark, str(data_root / "sf0.1")).star()


@pytest.fixture(scope="module")
def exact_profiles(stored):
    columns = ["minutes_played_seconds", *profiles.PROFILE_STATS]
    sums = (
        stored.facts.select("source_person_id", *columns)
        .toArrow()
        .to_pandas()
        .groupby("source_person_id")
        .sum()
    )
    sums = sums[sums.minutes_played_seconds >= 3600]
    rates = sums[columns[1:]].div(sums.minutes_played_seconds, axis=0)
    return (rates - rates.mean()) / rates.std(ddof=0)


def test_trailing_sums_use_only_prior_days_and_do_not_leak_test_rows(spark):
    history = [
        (1, False, 1),
        (2, True, 10),
        (2, True, 20),
        (3, False, 100),
        (4, True, 1000),
    ]
    input_rows = [
        (7, date(2025, 1, day), is_test, value) for day, is_test, value in history
    ]
    features_df = compute_trailing_sums(
        make_df_from_tuples(
            spark,
            input_rows,
            id="int",
            game_date="date",
            is_test="boolean",
            value="int",
        ),
        "id",
        "value",
        {"all": None, "day": 1},
    )
    assert rows(features_df, "day(game_date)", "all_sum", "all_count", "day_sum") == [
        (1, 0, 0, 0),
        (2, 1, 1, 1),
        (3, 1, 1, 0),
        (4, 131, 4, 100),
    ]


def test_home_win_model_beats_baseline_and_is_reproducible(stored, tmp_path):
    run = home_win.predict_home_win(stored, str(tmp_path / "first"))
    games = run.predictions.toPandas()
    assert len(games) >= 500
    assert games.home_win_probability.between(0, 1).all()
    assert ((games.home_win_probability - games.home_won) ** 2).mean() == pytest.approx(
        run.metrics["squared_error"]
    )
    assert run.metrics["squared_error"] < run.metrics["baseline_squared_error"]
    assert json.loads((tmp_path / "first/metrics.json").read_text()) == run.metrics

    probability = home_win.probability(LogisticRegressionModel.load(run.model_path))
    rescored_rows = rows(
        home_win.build_game_features(stored).where("is_test"),
        "source_game_id",
        probability,
    )
    assert rescored_rows == rows(
        run.predictions, "source_game_id", "home_win_probability"
    )
    assert rows(
        home_win.predict_home_win(stored, str(tmp_path / "second")).predictions
    ) == rows(run.predictions)


def test_points_forecast_beats_mean_baseline_by_ten_percent(stored, tmp_path):
    run = player_points.forecast_points(stored, str(tmp_path))
    lines = run.predictions.toPandas()
    assert np.isfinite(lines.predicted_points).all()
    assert (lines.predicted_points >= 0).all()
    assert (lines.predicted_points - lines.points).abs().mean() <= 0.9 * run.metrics[
        "baseline_absolute_error"
    ]
    forecast = player_points.expected_points_expr(
        LinearRegressionModel.load(run.model_path)
    )
    assert rows(
        player_points.build_line_features(stored).where("is_test"), forecast
    ) == sorted(lines.predicted_points)


def test_position_classifier_beats_majority_class_baseline(stored, tmp_path):
    run = positions.classify_positions(stored, str(tmp_path))
    players = run.predictions.toPandas()
    test_set = players[players.split == "test"]
    train_set = players[players.split == "train"]
    assert set(players.predicted_position) == {"G", "F", "C"}
    assert set(test_set.source_person_id % 5) == {0}
    baseline = (test_set.known_position == train_set.known_position.mode()[0]).mean()
    assert (
        test_set.known_position == test_set.predicted_position
    ).mean() >= baseline + 0.15
    assert run.metrics["baseline_accuracy"] == pytest.approx(baseline)
    rescored_df = positions.with_predicted_position(
        LogisticRegressionModel.load(run.model_path),
        positions.build_player_features(stored),
    )
    assert rows(rescored_df, *run.predictions.columns) == rows(run.predictions)


def test_models_return_default_predictions_without_training_data(spark, tmp_path):
    facts = [
        *make_game_facts("a", {10: 3, 20: 5}),
        *make_game_facts("level", {10: 1, 20: 1}),
        make_fact("unknown", person=10, minutes_played_seconds=3600),
    ]
    games = [
        game_row(game, home_team_id=10, away_team_id=20) for game in ("a", "level")
    ]
    season = star(spark, facts, games, players=[player_row(10, primary_position="G")])
    assert rows(
        home_win.predict_home_win(season, str(tmp_path / "win")).predictions
    ) == [("a", "2024-25", 10, 20, False, 0.5)]
    assert (
        rows(
            player_points.forecast_points(season, str(tmp_path / "points")).predictions,
            "predicted_points",
        )
        == [0.0] * 4
    )
    assert rows(
        positions.classify_positions(season, str(tmp_path / "position")).predictions
    ) == [(10, "test", "G", None)]


def test_similar_players_has_high_recall_against_exact_search(stored, exact_profiles):
    pairs = (
        profiles.similar_players(stored.facts)
        .toPandas()
        .sort_values(["source_person_id", "neighbor_rank"])
    )
    assert list(pairs.source_person_id) == list(exact_profiles.index.repeat(5))
    assert (pairs.source_person_id != pairs.similar_person_id).all()
    assert not pairs.duplicated(["source_person_id", "similar_person_id"]).any()
    assert pairs.equals(
        pairs.sort_values(["source_person_id", "distance", "similar_person_id"])
    )

    left, right = (
        exact_profiles.loc[pairs[column]].to_numpy()
        for column in ("source_person_id", "similar_person_id")
    )
    np.testing.assert_allclose(
        pairs.distance, np.linalg.norm(left - right, axis=1), atol=1e-9
    )
    vectors = exact_profiles.to_numpy()
    kth_distances = np.array(
        [
            np.partition(np.linalg.norm(vectors - vector, axis=1), 5)[5]
            for vector in vectors
        ]
    )
    assert (pairs.distance.to_numpy() <= kth_distances.repeat(5) + 1e-9).mean() >= 0.97


@pytest.mark.parametrize("players", [1, 3, 1100])
def test_identical_profiles_have_neighbors_and_share_one_archetype(
    spark, tmp_path, players
):
    facts = star(
        spark,
        [
            make_fact(person=person, minutes_played_seconds=3600, points=7)
            for person in range(players)
        ],
    ).facts
    neighbors = rows(
        profiles.similar_players(facts), "source_person_id", "neighbor_rank", "distance"
    )
    assert neighbors == [
        (person, rank, 0.0)
        for person in range(players)
        for rank in range(1, min(6, players))
    ]
    assert (
        rows(
            profiles.player_archetypes(facts, TableStore(spark, str(tmp_path))),
            "archetype",
            "distance",
        )
        == [(0, 0.0)] * players
    )


def test_archetype_clusters_are_compact_and_deterministic(
    spark, stored, exact_profiles, tmp_path
):
    store = TableStore(spark, str(tmp_path))
    result = profiles.player_archetypes(stored.facts, store)
    players = result.toPandas().set_index("source_person_id").loc[exact_profiles.index]
    centroids = exact_profiles.groupby(players.archetype).mean()
    assert list(centroids.index) == list(range(6))

    distances = np.linalg.norm(
        exact_profiles.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    np.testing.assert_allclose(
        players.distance,
        distances[np.arange(len(players)), players.archetype],
        atol=1e-9,
    )
    assert (distances.argmin(axis=1) == players.archetype).mean() >= 0.9
    assert (players.distance**2).sum() <= 0.55 * (exact_profiles.to_numpy() ** 2).sum()
    assert rows(store.read(profiles.ARCHETYPES), "archetype", "players") == sorted(
        players.archetype.value_counts().items()
    )
    assert rows(profiles.player_archetypes(stored.facts.repartition(5), store)) == rows(
        result
    )
