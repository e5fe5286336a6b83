"""Running totals over all messages, kept in Spark's state store. Retried and replayed events are not deduplicated.

Late messages are always included, so there is no watermark. State is one fixed-size row per key, never a list per group.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from hoopmart.functions.dates import truncate_to_utc_hour, parse_utc_timestamp
from hoopmart.functions.json_text import to_json_with_nulls
from hoopmart.functions.numbers import distinct_sketch
from hoopmart.functions.text import literal
from hoopmart.operators.frames import aggregate, with_columns
from hoopmart.operators.merge import SOURCE_ORDER
from hoopmart.operators.ranking import last_known
from hoopmart.record import GAME_ID, PERSON_ID, TEAM_ID, get_field_types
from hoopmart.reports.measures import HEADLINE_STATS, totals
from hoopmart.sources.topics import Source, Topic
from hoopmart.storage.staging import Staging
from hoopmart.streaming.events import parse_envelopes, flat_events
from hoopmart.streaming.jobs import (
    BATCH_TIME_EXPR,
    DRAIN_TRIGGER,
    TriggerConfig,
    StreamJob,
    get_batch_label,
)
from hoopmart.tables import LIVE_GAME_DIGITS, Table

TEAM_STATS = (*HEADLINE_STATS, "turnovers")

_TEAM_ATTRIBUTES = ("team_tricode", "team_city", "team_name")
_PLAYER_ATTRIBUTES = ("display_name", "team_tricode")


@dataclass(frozen=True)
class TotalsSpec:
    """A live table and the streaming aggregation that populates it.

    ``distinct`` names the output column of an exact distinct count (see ``_aggregate_with_distinct_markers``), and
    ``derived`` lists expressions for columns computed from that count.
    """

    table: Table
    of_messages: Callable[[DataFrame], DataFrame]
    distinct: str | None = None
    derived: tuple[str, ...] = ()

    @property
    def changelog_topic(self) -> str:
        return self.table.name.upper()


def _aggregate_team_game_totals(messages: DataFrame) -> DataFrame:
    return aggregate(
        flat_events(messages).filter("game_team_key IS NOT NULL"),
        ["game_team_key", GAME_ID, TEAM_ID],
        *last_known(_TEAM_ATTRIBUTES, SOURCE_ORDER),
        "count(*) AS player_rows_seen",
        *totals(TEAM_STATS, prefix="team"),
    )


def _aggregate_player_totals(messages: DataFrame) -> DataFrame:
    events_df = flat_events(messages).filter(f"{PERSON_ID} IS NOT NULL")
    attribute_exprs = last_known(_PLAYER_ATTRIBUTES, SOURCE_ORDER)
    return aggregate(
        events_df,
        [PERSON_ID],
        *attribute_exprs,
        "count(*) AS player_rows_seen",
        *totals(HEADLINE_STATS),
    )


def _aggregate_team_totals(messages: DataFrame) -> DataFrame:
    events_df = flat_events(messages).filter(f"{TEAM_ID} IS NOT NULL")
    return _aggregate_with_distinct_markers(
        events_df,
        [TEAM_ID],
        GAME_ID,
        *last_known(_TEAM_ATTRIBUTES, SOURCE_ORDER),
        *totals(TEAM_STATS),
    )


def _aggregate_team_reach(messages: DataFrame) -> DataFrame:
    return aggregate(
        flat_events(messages).filter(f"{TEAM_ID} IS NOT NULL"),
        [TEAM_ID],
        "count(*) AS messages",
        f"hll_sketch_estimate({distinct_sketch(GAME_ID)}) AS approx_games",
        f"hll_sketch_estimate({distinct_sketch(PERSON_ID)}) AS approx_players",
    )


def _aggregate_ingest_windows(messages: DataFrame) -> DataFrame:
    key_cols = ["window_start", "producer_name"]
    delay_us = "unix_micros(msg_time) - unix_micros(sent_at)"
    events_df = (
        parse_envelopes(messages)
        .selectExpr("*", f"{parse_utc_timestamp('ingested_at_utc')} AS sent_at")
        .filter("event_id IS NOT NULL AND sent_at IS NOT NULL")
        .selectExpr(
            f"{truncate_to_utc_hour('sent_at')} AS window_start",
            "coalesce(trace.producer_name, '') AS producer_name",
            "event_id",
            f"({delay_us} - pmod({delay_us}, 1000000)) div 1000000 AS delay_seconds",
        )
    )
    return _aggregate_with_distinct_markers(
        events_df,
        key_cols,
        "event_id",
        "count(*) AS messages",
        "max(delay_seconds) AS max_delay_seconds",
    )


def _aggregate_with_distinct_markers(
    df: DataFrame, key_cols: Sequence[str], value_col: str, *agg_exprs: str
) -> DataFrame:
    """Aggregate by key and add a marker row per distinct value, flagged ``is_new`` in the batch where it first appears.

    Counting the new markers gives an exact distinct count, which Structured Streaming does not support natively, using
    one aggregation and one scan of the messages. State is one row per key and value, spread across all partitions,
    whereas ``collect_set`` would keep a hot key's values in one. Partial aggregation reduces duplicates before the
    shuffle.
    """
    exploded_df = df.selectExpr(
        "*",
        BATCH_TIME_EXPR,
        f"explode(array_distinct(array(NULL, {value_col}))) AS sighted",
    )
    return aggregate(
        exploded_df,
        [*key_cols, "sighted"],
        *agg_exprs,
        "min(batch_time) = max(batch_time) AS is_new",
    )


def _build_counter_fields(*names: str) -> dict[str, str]:
    return dict.fromkeys(names, "bigint")


TEAM_GAME_TOTALS = TotalsSpec(
    Table(
        "team_game_stream_totals",
        {
            "game_team_key": "string",
            **get_field_types(GAME_ID, TEAM_ID, *_TEAM_ATTRIBUTES),
            **_build_counter_fields(
                "player_rows_seen", *(f"team_{stat}" for stat in TEAM_STATS)
            ),
        },
        key=("game_team_key",),
        by_game=True,
        game_digits=LIVE_GAME_DIGITS,
    ),
    _aggregate_team_game_totals,
)
PLAYER_TOTALS = TotalsSpec(
    Table(
        "player_stream_totals",
        {
            **get_field_types(PERSON_ID, *_PLAYER_ATTRIBUTES),
            **_build_counter_fields(
                "player_rows_seen", *(f"total_{stat}" for stat in HEADLINE_STATS)
            ),
        },
        key=(PERSON_ID,),
        by_key=True,
    ),
    _aggregate_player_totals,
)
TEAM_TOTALS = TotalsSpec(
    Table(
        "team_stream_totals",
        {
            **get_field_types(TEAM_ID, *_TEAM_ATTRIBUTES),
            **_build_counter_fields(
                "games_seen", *(f"total_{stat}" for stat in TEAM_STATS)
            ),
        },
        key=(TEAM_ID,),
    ),
    _aggregate_team_totals,
    distinct="games_seen",
)
TEAM_REACH = TotalsSpec(
    Table(
        "team_reach",
        _build_counter_fields(TEAM_ID, "messages", "approx_games", "approx_players"),
        key=(TEAM_ID,),
    ),
    _aggregate_team_reach,
)
INGEST_WINDOWS = TotalsSpec(
    Table(
        "ingest_windows",
        {
            "window_start": "timestamp",
            "producer_name": "string",
            **_build_counter_fields(
                "messages", "distinct_events", "retries", "max_delay_seconds"
            ),
        },
        key=("window_start", "producer_name"),
    ),
    _aggregate_ingest_windows,
    distinct="distinct_events",
    derived=("messages - distinct_events AS retries",),
)


class RunningTotals(StreamJob):
    """Upserts each micro-batch's updated totals into the target table and publishes them to an optional ``changelog``.

    Each batch is committed together with its label, so replaying it after a restart is idempotent.
    """

    def __init__(
        self,
        spec: TotalsSpec,
        topic: Source,
        root: str,
        trigger: TriggerConfig = DRAIN_TRIGGER,
        changelog: Topic | None = None,
    ):
        super().__init__(topic, root, trigger)
        self.totals = spec
        self.changelog = changelog

    def writer(self, messages: DataFrame) -> DataStreamWriter:
        return (
            self.totals.of_messages(messages)
            .writeStream.outputMode("update")
            .foreachBatch(self.on_batch)
        )

    def result(self) -> DataFrame:
        return self.store.read(self.totals.table)

    def on_batch(self, updates_df: DataFrame, batch_id: int) -> None:
        label = get_batch_label(updates_df, batch_id)
        with Staging(self.spark) as staging:
            # A replayed batch must be computed even if its output is already committed, or its state would not be saved.
            updates_df = staging.stage(
                self._rolled_up(updates_df) if self.totals.distinct else updates_df
            )
            if self.store.snapshot().note("batch") == label:
                return
            if self.changelog is not None:
                self.changelog.send(self._as_messages(updates_df), label)
            with self.store.change() as txn:
                txn.upsert(self.totals.table, updates_df)
                txn.note("batch", label)

    def _rolled_up(self, updates_df: DataFrame) -> DataFrame:
        """Return one row per updated key, adding its number of new values to the stored distinct count."""
        table = self.totals.table
        count_col = self.totals.distinct
        measure_cols = [
            name
            for name in updates_df.columns
            if name in table.columns and name not in table.key
        ]
        per_key_df = aggregate(
            updates_df,
            table.key,
            *(
                f"max({name}) FILTER (WHERE sighted IS NULL) AS {name}"
                for name in measure_cols
            ),
            "count(sighted) FILTER (WHERE is_new) AS new_values",
        )
        totals_df = per_key_df.join(
            self.store.read(table).selectExpr(*table.key, count_col),
            list(table.key),
            "left",
        )
        totals_df = with_columns(
            totals_df, **{count_col: f"coalesce({count_col}, 0) + new_values"}
        )
        return totals_df.selectExpr("*", *self.totals.derived)

    def _as_messages(self, updates_df: DataFrame) -> DataFrame:
        """Convert updates to changelog messages. They can share an offset because a batch updates each key once."""
        table = self.totals.table
        struct_fields = ", ".join(f"{name} AS {name.upper()}" for name in table.columns)
        return updates_df.selectExpr(
            f"{literal(self.totals.changelog_topic)} AS topic",
            "0L AS msg_offset",
            f"concat_ws(':', {', '.join(table.key)}) AS msg_key",
            f"{to_json_with_nulls(f'struct({struct_fields})')} AS msg_value",
            "current_timestamp() AS msg_time",
        )
