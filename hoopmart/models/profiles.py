"""Playing-style profiles built from career rates, with player similarity search and clustering."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame

from hoopmart.operators.frames import aggregate
from hoopmart.operators.neighbours import nearest_neighbours
from hoopmart.record import PERSON_ID
from hoopmart.storage.staging import Staging, stage
from hoopmart.storage.store import TableStore
from hoopmart.tables import Table

MIN_CAREER_SECONDS = 3600
PROFILE_STATS = (
    "points",
    "three_pointers_attempted",
    "rebounds_total",
    "assists",
    "steals",
    "blocks",
)
SIMILAR_PLAYERS = 5
ARCHETYPE_COUNT = 6

ARCHETYPES = Table(
    "archetypes",
    {"archetype": "int", "players": "bigint", **dict.fromkeys(PROFILE_STATS, "double")},
)

_PLAYERS_PER_TASK = 200_000


def compute_career_rates(facts: DataFrame, stats: Sequence[str]) -> DataFrame:
    """Compute ``total_seconds`` and per-second stat rates for qualified players (at least ``MIN_CAREER_SECONDS``)."""
    rate_exprs = (
        f"try_divide(sum({stat}), sum(minutes_played_seconds)) AS {stat}"
        for stat in stats
    )
    careers = aggregate(
        facts, [PERSON_ID], "sum(minutes_played_seconds) AS total_seconds", *rate_exprs
    )
    return careers.filter(f"total_seconds >= {MIN_CAREER_SECONDS}")


@dataclass(frozen=True)
class Profiles:
    """Qualified players with their standardised rates as ``vector``, the player count, and whether any rate varies."""

    rows: DataFrame
    size: int
    differ: bool

    @classmethod
    def of(cls, facts: DataFrame) -> Profiles:
        moment_exprs = {
            f"{name}_{stat}": f"{name}({stat})"
            for stat in PROFILE_STATS
            for name in ("avg", "stddev_pop")
        }
        rates, summary = Staging(facts.sparkSession).stage_measured(
            compute_career_rates(facts, PROFILE_STATS), size="count(*)", **moment_exprs
        )
        z_score_exprs = (
            _z_score_expr(stat, summary[f"avg_{stat}"], summary[f"stddev_pop_{stat}"])
            for stat in PROFILE_STATS
        )
        profiles_df = rates.selectExpr(
            PERSON_ID, "total_seconds", f"array({', '.join(z_score_exprs)}) AS vector"
        )
        return cls(
            profiles_df,
            summary["size"],
            differ=any(summary[f"stddev_pop_{stat}"] for stat in PROFILE_STATS),
        )


def similar_players(facts: DataFrame, k: int = SIMILAR_PLAYERS) -> DataFrame:
    """Find the ``k`` approximate nearest neighbours of each qualified player by profile."""
    profiles = Profiles.of(facts)
    neighbours = nearest_neighbours(
        profiles.rows.selectExpr(f"{PERSON_ID} AS id", "vector"), profiles.size, k
    )
    return neighbours.selectExpr(
        f"id AS {PERSON_ID}",
        "rank AS neighbor_rank",
        "neighbour AS similar_person_id",
        "distance",
    )


def player_archetypes(facts: DataFrame, store: TableStore) -> DataFrame:
    """Cluster profiles with k-means, store centroids and sizes, and return each player's distance to their centroid."""
    clustered_df = stage(_cluster_profiles(Profiles.of(facts)))
    # Decimal sums are order-independent, so reruns produce identical results.
    mean_exprs = (
        f"double(avg(CAST(vector[{index}] AS decimal(24, 15)))) AS {stat}"
        for index, stat in enumerate(PROFILE_STATS)
    )
    archetypes = store.replace(
        ARCHETYPES,
        aggregate(clustered_df, ["archetype"], "count(*) AS players", *mean_exprs),
    )
    squared_distance = " + ".join(
        f"pow(vector[{index}] - {stat}, 2)" for index, stat in enumerate(PROFILE_STATS)
    )
    return clustered_df.join(archetypes, "archetype").selectExpr(
        PERSON_ID, "total_seconds", "archetype", f"sqrt({squared_distance}) AS distance"
    )


def _cluster_profiles(profiles: Profiles) -> DataFrame:
    if not profiles.differ:
        return profiles.rows.selectExpr("*", "0 AS archetype")
    # Seeded k-means initialisation samples by row position, so partition and sort the rows deterministically first.
    num_partitions = 1 + profiles.size // _PLAYERS_PER_TASK
    sorted_df = profiles.rows.repartition(
        num_partitions, PERSON_ID
    ).sortWithinPartitions(PERSON_ID)
    k_means = KMeans(
        k=ARCHETYPE_COUNT,
        featuresCol="vector",
        predictionCol="archetype",
        seed=1,
        maxIter=30,
        tol=0.01,
    )
    return k_means.fit(sorted_df).transform(profiles.rows)


def _z_score_expr(column: str, mean: float | None, stddev: float | None) -> str:
    """Build a z-score expression. Moments are rounded to 12 significant digits; later digits vary with task order."""
    if not stddev:
        return "0D"
    return f"coalesce(({column} - {mean:.11e}) / {stddev:.11e}, 0)"
