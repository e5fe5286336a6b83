"""SQL expression builders for the totals and rates shared across reports."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from hoopmart.functions.numbers import rounded_ratio
from hoopmart.record import SHOT_TYPES

HEADLINE_STATS = ("points", "assists", "rebounds")
BOX_SCORE_STATS = (*HEADLINE_STATS, "steals", "blocks", "turnovers")
SHOOTING_STATS = tuple(
    f"{shot}_{outcome}" for shot in SHOT_TYPES for outcome in ("made", "attempted")
)

_STAT_SOURCE_COLUMNS = {
    "rebounds": "rebounds_total",
    "minutes_seconds": "minutes_played_seconds",
}
_RATE_NAMES = {"points": "ppg", "assists": "apg", "rebounds": "rpg"}


def count_of(stat: str) -> str:
    """Return the name of the source column that is summed for a report stat."""
    return _STAT_SOURCE_COLUMNS.get(stat, stat)


def totals(stats: Iterable[str], prefix: str = "total") -> list[str]:
    """Build a ``<prefix>_<stat>`` sum expression for each stat, coalescing null sums to 0."""
    return [f"coalesce(sum({count_of(stat)}), 0) AS {prefix}_{stat}" for stat in stats]


def build_rollup_exprs(stats: Iterable[str]) -> list[str]:
    """Build expressions that sum the pre-aggregated ``total_<stat>`` columns."""
    return [f"sum(total_{stat}) AS total_{stat}" for stat in stats]


def per_game(stat: str, games: str = "games") -> str:
    """Build a headline stat's per-game average, rounded to one decimal and aliased as ``ppg``, ``apg`` or ``rpg``."""
    return f"{rounded_ratio(f'total_{stat}', games, 1)} AS {_RATE_NAMES[stat]}"


def build_average_exprs(result_type: str) -> list[str]:
    """Build ``avg_<stat>`` for each headline stat: its total divided by ``games_played``, rounded to two decimals."""
    return [
        f"{rounded_ratio(f'total_{stat}', 'games_played', 2, result_type)} AS avg_{stat}"
        for stat in HEADLINE_STATS
    ]


def build_category_unpivot_expr() -> str:
    """Build an expression that unpivots the headline totals into three rows of ``category`` and ``total``."""
    pairs = ", ".join(f"'{stat}', total_{stat}" for stat in HEADLINE_STATS)
    return f"stack({len(HEADLINE_STATS)}, {pairs}) AS (category, total)"


def build_sorted_list_expr(
    columns: Sequence[str], order_by: Sequence[str], where: str = "true"
) -> str:
    """Build an aggregate that collects a small group's rows into an array of structs, sorted in ascending order."""
    entry_expr = f"struct(struct({', '.join(order_by)}) AS place, struct({', '.join(columns)}) AS entry)"
    return f"sort_array(collect_list({entry_expr}) FILTER (WHERE {where})).entry"
