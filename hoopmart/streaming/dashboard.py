"""The live dashboard: leaderboards and the latest team and player state, materialized from changelogs."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import cached_property, partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hoopmart.functions.json_text import variant_integer_text, parse_strict_json
from hoopmart.functions.league import team_full_name
from hoopmart.functions.numbers import parse_integer, rounded_ratio
from hoopmart.functions.text import literal, lookup, trim_whitespace
from hoopmart.operators.frames import with_columns, evaluate_once, union_all
from hoopmart.operators.merge import SOURCE_ORDER
from hoopmart.operators.ordered import number_rows
from hoopmart.operators.ranking import top_k
from hoopmart.record import PERSON_ID, TEAM_ID, get_field_types
from hoopmart.reports.measures import (
    build_category_unpivot_expr,
    build_sorted_list_expr,
)
from hoopmart.sources.topics import Source, Topic
from hoopmart.storage.partitioning import KEYS
from hoopmart.storage.staging import Staging
from hoopmart.storage.store import Transaction
from hoopmart.streaming.jobs import DRAIN_TRIGGER, TriggerConfig, TableJob
from hoopmart.streaming.order import with_source_order
from hoopmart.streaming.shortlist import PartitionTopK
from hoopmart.streaming.totals import (
    PLAYER_TOTALS,
    TEAM_STATS,
    TEAM_TOTALS,
    RunningTotals,
    TotalsSpec,
)
from hoopmart.tables import Table, build_struct_ddl

LEADERS_LIMIT = 5

ENTITY_STATE = Table(
    "dashboard_state",
    {
        "entity": "string",
        "entity_id": "bigint",
        "name": "string",
        **get_field_types("team_tricode", "team_city"),
        **dict.fromkeys(
            (
                "games_seen",
                "player_rows_seen",
                *(f"total_{stat}" for stat in TEAM_STATS),
            ),
            "bigint",
        ),
    },
    key=("entity", "entity_id"),
    by_key=True,
)


def team_board(teams: DataFrame, conferences: DataFrame) -> DataFrame:
    """Rank the league's teams by their running point totals."""
    league_teams = with_columns(
        _filter_league_teams(teams, conferences),
        team_tricode=trim_whitespace("team_tricode"),
        team_name=team_full_name(),
        points_per_game=rounded_ratio("total_points", "games_seen", 2),
    )
    with_sort_key = with_columns(
        league_teams,
        place=f"struct(-total_points, -points_per_game, team_name, {TEAM_ID})",
    )
    return with_columns(
        number_rows(with_sort_key, "board_rank", ["place"]),
        board_rank="int(board_rank)",
    )


def player_leaders(
    players: DataFrame, conferences: DataFrame, within: Sequence[str] = ()
) -> DataFrame:
    """Return the top five in points, assists and rebounds among players whose latest team is in the league."""
    candidates = _filter_league_teams(players, conferences).selectExpr(
        "*", build_category_unpivot_expr()
    )
    order_by = ["total DESC", "coalesce(display_name, '')", PERSON_ID]
    return top_k(
        candidates, ["category", *within], order_by, LEADERS_LIMIT, "leader_rank"
    )


def _filter_league_teams(df: DataFrame, conferences: DataFrame) -> DataFrame:
    league_tricodes = conferences.selectExpr("team_tricode AS league_tricode")
    return df.join(
        league_tricodes,
        F.expr(f"{trim_whitespace('team_tricode')} = league_tricode"),
        "left_semi",
    )


def _hash_league_tricodes(conferences: DataFrame) -> str:
    return conferences.selectExpr(
        "sha2(to_json(sort_array(collect_set(team_tricode))), 256)"
    ).first()[0]


@dataclass(frozen=True)
class Leaderboard:
    """A leaderboard definition: the running totals to rank, the ranking function and the output table."""

    entity: str
    totals: TotalsSpec
    rank: Callable[[DataFrame, DataFrame], DataFrame]
    table: Table


TEAM_LEADERBOARD = Leaderboard(
    "team",
    TEAM_TOTALS,
    team_board,
    Table(
        "team_board",
        {
            TEAM_ID: "bigint",
            "board_rank": "int",
            **get_field_types("team_tricode", "team_name"),
            "games_seen": "bigint",
            "total_points": "bigint",
            "points_per_game": "double",
            **dict.fromkeys(
                ("total_assists", "total_rebounds", "total_turnovers"), "bigint"
            ),
        },
    ),
)
PLAYER_LEADERBOARD = Leaderboard(
    "player",
    PLAYER_TOTALS,
    player_leaders,
    Table(
        "player_leaders",
        {
            "category": "string",
            "leader_rank": "int",
            **get_field_types(PERSON_ID, "display_name", "team_tricode"),
            "total": "bigint",
        },
    ),
)

_TEAM_DISPLAY_FIELDS = {
    name: dtype
    for name, dtype in TEAM_LEADERBOARD.table.columns.items()
    if name != "board_rank"
}
_PLAYER_DISPLAY_FIELDS = {
    **get_field_types(PERSON_ID, "display_name", "team_tricode"),
    **dict.fromkeys(
        ("total_points", "total_assists", "total_rebounds", "player_rows_seen"),
        "bigint",
    ),
}
_TOP_LISTS = {
    "top_scorers": "points",
    "top_assists": "assists",
    "top_rebounds": "rebounds",
}
DASHBOARD_PAYLOAD = Table(
    "dashboard_payload",
    {
        "ready": "boolean",
        "last_update_ts": "timestamp",
        "team_leaderboard": f"array<{build_struct_ddl(_TEAM_DISPLAY_FIELDS)}>",
        **dict.fromkeys(
            _TOP_LISTS, f"array<{build_struct_ddl(_PLAYER_DISPLAY_FIELDS)}>"
        ),
    },
)


class LiveLeaderboard(RunningTotals):
    """Maintains running totals and publishes their ranking after each batch, since a stream cannot be ranked.

    The player table is large, so it is ranked through ``PartitionTopK`` and a batch reads only the changed partitions.
    """

    def __init__(
        self,
        leaderboard: Leaderboard,
        conferences: DataFrame,
        topic: Source,
        root: str,
        trigger: TriggerConfig = DRAIN_TRIGGER,
    ):
        super().__init__(leaderboard.totals, topic, root, trigger)
        self.board = leaderboard
        self.conferences = conferences

    def on_batch(self, updated_totals: DataFrame, batch_id: int) -> None:
        super().on_batch(updated_totals, batch_id)
        with Staging(self.spark) as staging, self.store.change() as txn:
            table = self.totals.table
            candidates = (
                self._shortlist.update(txn, staging)
                if table.by_key
                else txn.before.read(table)
            )
            txn.replace(self.board.table, self.board.rank(candidates, self.conferences))

    def result(self) -> DataFrame:
        return self.store.read(self.board.table)

    @cached_property
    def _shortlist(self) -> PartitionTopK:
        select_candidates = partial(
            player_leaders, conferences=self.conferences, within=[KEYS]
        )
        return PartitionTopK(
            self.store,
            self.totals.table,
            select_candidates,
            _hash_league_tricodes(self.conferences),
        )


def parse_entity_updates(changelog: DataFrame) -> DataFrame:
    """Parse the usable changelog messages into ``ENTITY_STATE`` rows. An update may be nested in a ``ROW`` field."""
    team_cols = TEAM_TOTALS.table.columns
    player_cols = PLAYER_TOTALS.table.columns
    fields = {
        name.upper(): "variant" if name in (TEAM_ID, PERSON_ID) else "string"
        for name in {**team_cols, **player_cols}
    }
    entity_expr = lookup(
        "topic",
        {
            board.totals.changelog_topic: board.entity
            for board in (TEAM_LEADERBOARD, PLAYER_LEADERBOARD)
        },
    )
    messages = evaluate_once(
        with_source_order(changelog)
        .selectExpr("*", f"{entity_expr} AS entity")
        .filter("entity IS NOT NULL"),
        "value",
        parse_strict_json(
            "msg_value", build_struct_ddl({**fields, "ROW": build_struct_ddl(fields)})
        ),
    )

    def choose_by_entity(team_expr: str, player_expr: str) -> str:
        return f"IF(entity = 'team', {team_expr}, {player_expr})"

    def build_field_expr(name: str) -> str:
        is_string = ENTITY_STATE.columns[name] == "string"
        value = (
            f"state.{name}"
            if is_string
            else f"coalesce(try_cast(state.{name} AS bigint), 0)"
        )
        return f"{choose_by_entity(*(value if name in cols else 'NULL' for cols in (team_cols, player_cols)))} AS {name}"

    is_wrapped = f"{choose_by_entity(f'value.{TEAM_ID}', f'value.{PERSON_ID}')} IS NULL"
    unwrapped = f"struct({', '.join(f'value.{name} AS {name}' for name in fields)})"
    return (
        messages.selectExpr("*", f"IF({is_wrapped}, value.ROW, {unwrapped}) AS state")
        .selectExpr(
            "entity",
            f"{parse_integer(variant_integer_text(choose_by_entity(f'state.{TEAM_ID}', f'state.{PERSON_ID}')))} AS entity_id",
            f"{choose_by_entity('state.team_name', 'state.display_name')} AS name",
            *(
                build_field_expr(name)
                for name in ENTITY_STATE.columns
                if name in team_cols or name in player_cols
            ),
            SOURCE_ORDER,
        )
        .filter("entity_id IS NOT NULL")
    )


class DashboardState(TableJob):
    """Upserts the latest update for each team and player. Unusable messages are skipped and never delete state."""

    def apply(
        self, messages: DataFrame, txn: Transaction, staging: Staging, batch_label: str
    ) -> None:
        updates, metrics = staging.stage_measured(
            parse_entity_updates(messages), updates="count(*)"
        )
        if metrics["updates"]:
            txn.upsert(ENTITY_STATE, updates)
        if metrics["updates"] or not messages.filter("msg_value IS NOT NULL").isEmpty():
            txn.note("last_update", datetime.now(UTC).isoformat())

    def result(self) -> DataFrame:
        return self.store.read(ENTITY_STATE)

    def board(self, leaderboard: Leaderboard, conferences: DataFrame) -> DataFrame:
        """Compute a leaderboard from the current state, for a dashboard that reads only the changelogs."""
        return _rank_entities(
            self.store.read(ENTITY_STATE), leaderboard, conferences
        ).selectExpr(*leaderboard.table.columns)


class Dashboard(DashboardState):
    """Publishes the single-row dashboard payload after each batch, built from one consistent snapshot of the state.

    The payload is computed from a ``PartitionTopK`` of that state, so a batch reads only the changed partitions.
    """

    def __init__(
        self,
        conferences: DataFrame,
        topic: Topic,
        root: str,
        trigger: TriggerConfig = DRAIN_TRIGGER,
    ):
        super().__init__(topic, root, trigger)
        self.conferences = conferences

    def start(self) -> StreamingQuery:
        # Empty topics never trigger a batch but still count as read, so publish the initial payload here.
        if (
            not self.store.snapshot().has(DASHBOARD_PAYLOAD)
            and self.topic.read().isEmpty()
        ):
            self._publish()
        return super().start()

    def on_batch(self, messages: DataFrame, batch_id: int) -> None:
        super().on_batch(messages, batch_id)
        self._publish()

    def result(self) -> DataFrame:
        """Return the latest payload. Until the topics have been read, ``ready`` is false and the lists are empty."""
        snapshot = self.store.snapshot()
        return (
            snapshot.read(DASHBOARD_PAYLOAD)
            if snapshot.has(DASHBOARD_PAYLOAD)
            else self._payload(ENTITY_STATE.empty(self.spark), False)
        )

    @cached_property
    def _shortlist(self) -> PartitionTopK:
        def select_candidates(state: DataFrame) -> DataFrame:
            teams, players = (
                _get_entity_totals(state, board)
                for board in (TEAM_LEADERBOARD, PLAYER_LEADERBOARD)
            )
            return union_all(
                [
                    _filter_league_teams(teams, self.conferences),
                    player_leaders(players, self.conferences, [KEYS]),
                ]
            )

        return PartitionTopK(
            self.store,
            ENTITY_STATE,
            select_candidates,
            _hash_league_tricodes(self.conferences),
        )

    def _publish(self) -> None:
        with Staging(self.spark) as staging, self.store.change(
            source=self.topic.name
        ) as txn:
            candidates = self._shortlist.update(txn, staging)
            txn.replace(
                DASHBOARD_PAYLOAD,
                self._payload(candidates, True, txn.before.note("last_update")),
            )

    def _payload(
        self, state: DataFrame, ready: bool, last_update: str | None = None
    ) -> DataFrame:
        ranked = union_all(
            _rank_entities(state, board, self.conferences)
            for board in (TEAM_LEADERBOARD, PLAYER_LEADERBOARD)
        )
        list_specs = {
            "team_leaderboard": (_TEAM_DISPLAY_FIELDS, "board_rank", "entity = 'team'")
        }
        list_specs |= {
            name: (_PLAYER_DISPLAY_FIELDS, "leader_rank", f"category = '{category}'")
            for name, category in _TOP_LISTS.items()
        }
        return ranked.selectExpr(
            f"{ready} AS ready",
            f"timestamp({literal(last_update and datetime.fromisoformat(last_update))}) AS last_update_ts",
            *(
                f"{build_sorted_list_expr(list(fields), [rank_col], predicate)} AS {name}"
                for name, (fields, rank_col, predicate) in list_specs.items()
            ),
        )


def _rank_entities(
    state: DataFrame, leaderboard: Leaderboard, conferences: DataFrame
) -> DataFrame:
    return leaderboard.rank(_get_entity_totals(state, leaderboard), conferences)


def _get_entity_totals(state: DataFrame, leaderboard: Leaderboard) -> DataFrame:
    """Filter the state to the leaderboard's entity type and alias its columns to match the running totals schema."""
    (id_column,) = leaderboard.totals.table.key
    entity_state = state.filter(f"entity = '{leaderboard.entity}'")
    return entity_state.selectExpr(
        "*", f"entity_id AS {id_column}", "name AS team_name", "name AS display_name"
    )
