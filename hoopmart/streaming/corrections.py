"""Live results that apply corrections: only the latest valid message for each stat line counts.

A streaming aggregation cannot retract earlier values. These jobs instead keep the current stat lines in a table
partitioned by game. Each batch reads only the partitions of the affected games and recomputes those games.
"""

from __future__ import annotations

from abc import abstractmethod

from pyspark.sql import DataFrame

from hoopmart.functions.text import first_matching_label
from hoopmart.operators.frames import aggregate, union_all
from hoopmart.operators.merge import SOURCE_ORDER
from hoopmart.operators.ranking import last_per_key
from hoopmart.record import GAME_ID, STAT_LINE_KEY, TEAM_ID, get_field_types
from hoopmart.reports.measures import HEADLINE_STATS, totals
from hoopmart.storage.staging import Staging
from hoopmart.storage.store import Transaction
from hoopmart.streaming.events import validate_messages, get_valid_records
from hoopmart.streaming.jobs import TableJob
from hoopmart.tables import LIVE_GAME_DIGITS, SOURCE_ORDER_TYPE, Table

_LINE_VALUE_FIELDS = {
    "place": SOURCE_ORDER_TYPE,
    **get_field_types("home_away", "points", "assists", "rebounds_total"),
}
_CURRENT_TOTAL_COLUMNS = (
    "games",
    "stat_lines",
    *(f"total_{stat}" for stat in HEADLINE_STATS),
)
_SUPERSEDED_COLUMNS = ("superseded_events", "superseded_points")

CURRENT_LINES = Table(
    "current_lines",
    {**get_field_types(*STAT_LINE_KEY), **_LINE_VALUE_FIELDS},
    key=STAT_LINE_KEY,
    by_game=True,
    game_digits=LIVE_GAME_DIGITS,
)
CORRECTED_TOTALS = Table(
    "corrected_totals",
    dict.fromkeys((TEAM_ID, *_CURRENT_TOTAL_COLUMNS, *_SUPERSEDED_COLUMNS), "bigint"),
    key=(TEAM_ID,),
)
SCOREBOARD = Table(
    "scoreboard",
    {
        GAME_ID: "string",
        **dict.fromkeys(
            ("home_team_id", "away_team_id", "home_points", "away_points"), "bigint"
        ),
        "leader": "string",
        "stat_lines": "bigint",
    },
    key=(GAME_ID,),
    by_game=True,
    game_digits=LIVE_GAME_DIGITS,
)


class _CurrentLinesJob(TableJob):
    @abstractmethod
    def update(
        self,
        txn: Transaction,
        incoming: DataFrame,
        existing: DataFrame,
        merged: DataFrame,
    ) -> None:
        """Update the result from the incoming stat lines and the affected games' lines before and after the merge."""

    def apply(
        self, messages: DataFrame, txn: Transaction, staging: Staging, batch_label: str
    ) -> None:
        records = get_valid_records(validate_messages(messages)).selectExpr(
            "*", f"{SOURCE_ORDER} AS place"
        )
        incoming = staging.stage(
            records.selectExpr(*CURRENT_LINES.columns, SOURCE_ORDER)
        )
        partition_lines = txn.before.read(
            CURRENT_LINES, txn.before.partitions_of(CURRENT_LINES, incoming)
        )
        existing = staging.stage(
            partition_lines.join(
                incoming.selectExpr(GAME_ID).distinct(), GAME_ID, "left_semi"
            )
        )
        merged = last_per_key(
            union_all([existing, incoming]),
            STAT_LINE_KEY,
            ["place"],
            list(_LINE_VALUE_FIELDS),
        )
        txn.upsert(CURRENT_LINES, incoming)
        self.update(txn, incoming, existing, merged)


class CorrectedTotals(_CurrentLinesJob):
    """Maintains team totals over the current stat lines, and the amount by which plain running totals overcount."""

    def update(
        self,
        txn: Transaction,
        incoming: DataFrame,
        existing: DataFrame,
        merged: DataFrame,
    ) -> None:
        """Apply the batch's deltas. Every incoming line is counted as superseded, then subtracted while current."""
        contributions = [
            txn.before.read(CORRECTED_TOTALS),
            aggregate(
                incoming,
                [TEAM_ID],
                "count(*) AS superseded_events",
                "sum(points) AS superseded_points",
            ),
            self._holding(existing, sign=-1),
            self._holding(merged, sign=1),
        ]
        sum_exprs = (
            f"coalesce(sum({name}), 0) AS {name}"
            for name in (*_CURRENT_TOTAL_COLUMNS, *_SUPERSEDED_COLUMNS)
        )
        txn.replace(
            CORRECTED_TOTALS, aggregate(union_all(contributions), [TEAM_ID], *sum_exprs)
        )

    def result(self) -> DataFrame:
        return self.store.read(CORRECTED_TOTALS)

    @staticmethod
    def _holding(stat_lines: DataFrame, sign: int) -> DataFrame:
        team_totals = aggregate(
            stat_lines,
            [TEAM_ID],
            f"count(DISTINCT {GAME_ID}) AS games",
            "count(*) AS stat_lines",
            *totals(HEADLINE_STATS),
        )
        return team_totals.selectExpr(
            TEAM_ID,
            f"{-sign} * stat_lines AS superseded_events",
            f"{-sign} * total_points AS superseded_points",
            *(f"{sign} * {name} AS {name}" for name in _CURRENT_TOTAL_COLUMNS),
        )


class Scoreboard(_CurrentLinesJob):
    """Maintains each game's home and away teams, their points and the current leader."""

    def update(
        self,
        txn: Transaction,
        incoming: DataFrame,
        existing: DataFrame,
        merged: DataFrame,
    ) -> None:
        sides = ("home", "away")
        team_scores = aggregate(
            merged,
            [GAME_ID, TEAM_ID],
            "sum(points) AS points",
            "count(*) AS stat_lines",
            *(
                f"max(IF(home_away = '{side}', place, NULL)) AS last_{side}"
                for side in sides
            ),
        )
        game_scores = aggregate(
            team_scores,
            [GAME_ID],
            *(f"max_by({TEAM_ID}, last_{side}) AS {side}_team_id" for side in sides),
            *(f"max_by(points, last_{side}) AS {side}_points" for side in sides),
            "sum(stat_lines) AS stat_lines",
        )
        leader = first_matching_label(
            {"home": "home_points > away_points", "away": "home_points < away_points"},
            "level",
        )
        scoreboard = game_scores.selectExpr(
            "*", f"IF(home_team_id <> away_team_id, {leader}, NULL) AS leader"
        )
        txn.upsert(SCOREBOARD, scoreboard)

    def result(self) -> DataFrame:
        return self.store.read(SCOREBOARD)
