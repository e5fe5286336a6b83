"""Test the distributed algorithms against brute-force reference implementations."""

import random
from collections import Counter, defaultdict
from itertools import accumulate, permutations

import pytest

from hoopmart.analytics import overviews, teammates
from hoopmart.operators.cliques import CliqueGraph
from hoopmart.operators.ordered import OrderedGroups
from hoopmart.queries import analytics
from hoopmart.reports.games import filter_season_games
from hoopmart.sources.dataset import Dataset
from hoopmart.storage.staging import Staging
from tests.builders import make_fact, rows, star, make_df_from_tuples
from tests.comparison import assert_matches_reference_sql
from tests.execution import get_executed_plan, without_broadcasts


@pytest.mark.parametrize("group", [["name"], []])
def test_split_groups_match_unsplit_window_results(spark, small_windows, group):
    rng = random.Random(1)
    data = [
        (rng.choice([*"aaaaaab", None, None]), position, rng.randrange(-5, 9))
        for position in range(70)
    ]
    ordered = OrderedGroups.of(
        make_df_from_tuples(
            spark, rng.sample(data, 70), name="string", place="int", value="int"
        ),
        group,
        ["place"],
    )
    assert ordered.is_split

    expected = []
    for group_rows in (
        [[row for row in data if row[0] == name] for name in ("a", "b", None)]
        if group
        else [data]
    ):
        _, positions, values = zip(*group_rows, strict=True)
        preceding_values = [
            list(reversed(values[:index]))[:7] for index in range(len(values))
        ]
        expected += zip(positions, accumulate(values), preceding_values, strict=True)
    result_df = (
        ordered.running_totals(total="value").preceding("earlier", "value", 7).rows
    )
    assert rows(result_df, "place", "total", "earlier") == sorted(expected)


@pytest.mark.parametrize(
    "query", [analytics.player_rolling_form, analytics.player_team_stints]
)
def test_query_matches_reference_when_player_rows_span_tasks(
    spark, data_root, small_windows, query
):
    data_dir = str(data_root / "sf0.001")
    assert_matches_reference_sql(
        query(spark, data_dir).toArrow(), query.__name__, data_dir
    )


@pytest.fixture(scope="module")
def network():
    """Return fact rows for a teammate graph.

    The graph has a path, random lineups, three large overlapping cliques, a disconnected component,
    an isolated player and a player with zero minutes.
    """
    rng = random.Random(2)
    lineups = [[100 + step, 101 + step] for step in range(4)] + [
        [104, 5],
        [200, 201],
        [200, 201],
        [300],
    ]
    lineups += [rng.sample(range(30), rng.randint(2, 4)) for _ in range(12)]
    lineups += [
        list(range(20, 32)),
        list(range(28, 40)),
        list(range(28, 40)),
        [22, 23, 39],
    ]
    facts = [
        make_fact(f"g{game}", 100 + game, person)
        for game, lineup in enumerate(lineups)
        for person in lineup
    ]
    facts += [
        make_fact(f"home{game}", 1, person) for game in range(7) for person in (100, 99)
    ]
    return [*facts, make_fact("home0", 1, 400, minutes_played_seconds=0)]


def compute_edge_weights(facts):
    lineups = defaultdict(list)
    weights = {row["source_person_id"]: Counter() for row in facts}
    for row in facts:
        if row["minutes_played_seconds"] > 0:
            lineups[row["source_game_id"], row["source_team_id"]].append(
                row["source_person_id"]
            )
    for lineup in lineups.values():
        for src, dst in permutations(lineup, 2):
            weights[src][dst] += 1
    return weights


def compute_shortest_distances(source, weights):
    distances, queue = {source: 0}, [source]
    for person in queue:
        for neighbour in weights[person].keys() - distances.keys():
            distances[neighbour] = distances[person] + 1
            queue.append(neighbour)
    return distances


def test_connected_components_match_bfs(spark, network):
    long_path = [
        make_fact(f"path{step}", 2, 1000 + step + end)
        for step in range(200)
        for end in (0, 1)
    ]
    weights = compute_edge_weights(network + long_path)
    distances = {
        person: compute_shortest_distances(person, weights) for person in weights
    }
    expected = sorted(
        (person, min(reachable), len(reachable))
        for person, reachable in distances.items()
    )
    assert (
        rows(teammates.components(star(spark, network + long_path).facts)) == expected
    )


def test_degrees_of_separation_match_bfs(spark, network):
    weights = compute_edge_weights(network)
    distances = {
        source: compute_shortest_distances(source, weights) for source in (99, 100)
    }
    expected = sorted(
        (
            person,
            *min(
                (
                    (hops[person], source)
                    for source, hops in distances.items()
                    if person in hops
                ),
                default=(None, None),
            ),
        )
        for person in weights
    )
    assert (
        rows(teammates.compute_degrees_of_separation(star(spark, network).facts))
        == expected
    )


def test_large_overlapping_lineups_do_not_materialize_edge_list(spark):
    staged_row_counts = []

    class CountingStaging(Staging):
        def stage_measured(self, df, **measures):
            staged_df, metrics = super().stage_measured(df, size="count(*)", **measures)
            staged_row_counts.append(metrics["size"])
            return staged_df, metrics

    members = [
        (clique, node)
        for node in range(1, 1001)
        for clique in range(10)
        if node >> clique & 1
    ]
    graph = CliqueGraph(
        make_df_from_tuples(spark, members, clique="int", node="bigint"),
        CountingStaging(spark),
    )
    expected = [
        (node, sum(1 for other in range(1, 1001) if node & other) - 1)
        for node in range(1, 1001)
    ]
    assert rows(graph.neighbour_counts()) == expected
    assert sum(rows(graph.page_rank(1000, 0.85, 2)[0], "score")) == pytest.approx(1)
    assert max(staged_row_counts) <= 2 * len(members)


def test_page_rank_matches_power_iteration(spark, network):
    weights = compute_edge_weights(network)
    scores = dict.fromkeys(weights, 1 / len(weights))
    for _ in range(20):
        contributions = Counter()
        for person, score in scores.items():
            out_weights = weights[person] or Counter(list(weights))
            contributions.update(
                {
                    dst: score * weight / out_weights.total()
                    for dst, weight in out_weights.items()
                }
            )
        scores = {
            person: 0.15 / len(weights) + 0.85 * contributions[person]
            for person in weights
        }
    expected = [
        (person, len(weights[person]), pytest.approx(scores[person], rel=1e-10))
        for person in sorted(weights)
    ]
    assert rows(teammates.page_rank(star(spark, network).facts)) == expected


def test_page_rank_is_unchanged_with_large_cliques_and_split_blocks(
    spark, network, monkeypatch
):
    monkeypatch.setattr("hoopmart.analytics.teammates.PAGE_RANK_ITERATIONS", 3)
    facts_df = star(spark, network).facts
    expected = [
        (*id_and_degree, pytest.approx(score, rel=1e-10))
        for *id_and_degree, score in rows(teammates.page_rank(facts_df))
    ]
    monkeypatch.setattr("hoopmart.operators.cliques.MAX_PACKED_SIZE", 3)
    monkeypatch.setattr("hoopmart.operators.cliques.MEMBERS_PER_BLOCK", 3)
    assert rows(teammates.page_rank(facts_df)) == expected


def test_overlapping_lineups_shuffle_records_per_player_not_per_appearance(spark):
    rng = random.Random(3)
    session = without_broadcasts(spark)
    members = [
        (clique, node) for clique in range(200) for node in rng.sample(range(15), 10)
    ]
    graph = CliqueGraph(
        make_df_from_tuples(session, members, clique="int", node="bigint"),
        Staging(session),
    )
    exchanges = get_executed_plan(graph.page_rank(15, 0.85, 1)[0]).find(
        "ShuffleExchange"
    )
    assert (
        sum(exchange.metric("shuffleRecordsWritten") for exchange in exchanges)
        < len(members) / 4
    )


def test_approximate_percentiles_are_within_rank_error(spark, data_dir):
    star_schema = Dataset(spark, data_dir).star()
    appearances_df = star_schema.facts.where("minutes_played_seconds > 0").join(
        filter_season_games(star_schema.games), "source_game_id"
    )
    stat_lines = appearances_df.select(
        "season_label", "points", "minutes_played_seconds"
    ).toPandas()
    estimates = overviews.estimate_scoring_percentiles(star_schema).collect()
    assert len(estimates) == 2 * stat_lines.season_label.nunique()
    for row in estimates:
        values = stat_lines[stat_lines.season_label == row.season_label][row.measure]
        assert row.stat_lines == len(values)
        for name, quantile in overviews.PERCENTILES.items():
            assert (values == row[name]).any()
            assert (values < row[name]).mean() <= quantile + 0.005
            assert (values <= row[name]).mean() >= quantile - 0.005
