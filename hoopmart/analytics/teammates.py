"""Teammate graph analytics. Two players are teammates if both had playing time for the same team in the same game."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoopmart.functions.league import game_team_key
from hoopmart.operators.cliques import CliqueGraph, distinct_cliques
from hoopmart.operators.frames import aggregate, join_skewed, left_join_all
from hoopmart.operators.graphs import connected_components, nearest_sources
from hoopmart.record import GAME_ID, PERSON_ID, TEAM_ID
from hoopmart.storage.staging import Staging, stage

DAMPING_FACTOR = 0.85
PAGE_RANK_ITERATIONS = 20


def components(facts: DataFrame) -> DataFrame:
    """Return the id (smallest person id) and size of each player's connected component.

    Linking each player in a lineup to its smallest person id yields the same components as generating all pairwise edges.
    """
    lineups = _get_lineup_cliques(facts)
    min_nodes = aggregate(lineups, ["clique"], "min(node) AS dst")
    labels = connected_components(
        join_skewed(lineups, min_nodes, "clique").selectExpr("node AS src", "dst")
    )
    labelled = stage(
        _get_player_nodes(facts)
        .join(labels, "node", "left")
        .selectExpr("node", "coalesce(label, node) AS label")
    )
    sizes = aggregate(
        labelled, ["label"], "min(node) AS component_id", "count(*) AS component_size"
    )
    return join_skewed(labelled, sizes, "label").selectExpr(
        f"node AS {PERSON_ID}", "component_id", "component_size"
    )


def compute_degrees_of_separation(facts: DataFrame) -> DataFrame:
    """Compute each player's shortest-path distance, in hops, to any player on the team with the most fact rows."""
    team_counts = aggregate(facts, [TEAM_ID], "count(*) AS facts")
    top_team_id = team_counts.selectExpr(
        f"min_by({TEAM_ID}, struct(-facts, {TEAM_ID}))"
    ).scalar()
    sources = (
        _get_lineup_cliques(facts.filter(F.col(TEAM_ID) == top_team_id))
        .selectExpr("node")
        .distinct()
    )
    with Staging(facts.sparkSession) as staging:
        distances = nearest_sources(
            distinct_cliques(_get_lineup_cliques(facts), staging), sources, staging
        )
        player_distances = _get_player_nodes(facts).join(distances, "node", "left")
        return stage(
            player_distances.selectExpr(
                f"node AS {PERSON_ID}", "hops", "source AS nearest_source_id"
            )
        )


def page_rank(facts: DataFrame) -> DataFrame:
    """Compute each player's distinct teammate count and PageRank, with edges weighted by games played together."""
    with Staging(facts.sparkSession) as staging:
        players, metrics = staging.stage_measured(
            _get_player_nodes(facts), players="greatest(count(*), 1)"
        )
        graph = CliqueGraph(_get_lineup_cliques(facts), staging)
        scores, isolated_node_score = graph.page_rank(
            metrics["players"], DAMPING_FACTOR, PAGE_RANK_ITERATIONS
        )
        ranked = left_join_all(players, ["node"], graph.neighbour_counts(), scores)
        ranked = ranked.fillna({"neighbours": 0, "score": isolated_node_score})
        return stage(
            ranked.selectExpr(
                f"node AS {PERSON_ID}", "neighbours AS teammates", "score"
            )
        )


def _get_player_nodes(facts: DataFrame) -> DataFrame:
    return facts.selectExpr(f"{PERSON_ID} AS node").distinct()


def _get_lineup_cliques(facts: DataFrame) -> DataFrame:
    appearances = facts.filter("minutes_played_seconds > 0")
    return appearances.selectExpr(
        f"{game_team_key(GAME_ID, TEAM_ID)} AS clique", f"{PERSON_ID} AS node"
    )
