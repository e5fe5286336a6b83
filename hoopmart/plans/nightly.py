"""The nightly run: discover new games, fetch and log their box scores, publish them as events and load them."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame

from hoopmart.functions.text import literal
from hoopmart.ingest import box_scores, records
from hoopmart.ingest.listings import listing_rows
from hoopmart.ingest.records import RawInput
from hoopmart.operators.frames import aggregate, with_columns, run_concurrently
from hoopmart.operators.reduction import bloom_semi_join
from hoopmart.plans.discovery import Discovery, ScanConfig
from hoopmart.record import GAME_ID, STAT_LINE_KEY
from hoopmart.sources.topics import Topic
from hoopmart.storage.deliveries import CommitLog
from hoopmart.storage.staging import Staging
from hoopmart.streaming.consumer import Consumer
from hoopmart.streaming.producer import Producer
from hoopmart.tables import Table
from hoopmart.warehouse import STAR, Warehouse

log = logging.getLogger(__name__)

NIGHTLY_PRODUCER = "incremental-boxscore-producer"
RAW_LOG = Table("raw_log", {"body": "string"}, format="text")
LOGGED_GAMES = Table("logged_games", {GAME_ID: "string", "payload_digest": "string"})

_PAYLOAD_DIGEST = "md5(body) AS payload_digest"


@dataclass(frozen=True)
class NightlyRun:
    """The result of a nightly run: the status of each new game, the starting watermark and the run's counts."""

    run_id: str
    discovery: Discovery
    games: DataFrame
    counts: dict[str, int]

    def report(self) -> DataFrame:
        """Return a single-row run summary, with the failed game ids sorted by date."""
        watermark = self.discovery.watermark
        return self.games.filter("status = 'failed'").selectExpr(
            f"{literal(self.run_id)} AS producer_run_id",
            f"string({literal(watermark.game_id)}) AS latest_game_id",
            f"date({literal(watermark.game_date)}) AS watermark_date",
            f"int({literal(self.discovery.scan_start_year)}) AS scan_start_year",
            *(f"{count}L AS {name}" for name, count in self.counts.items()),
            f"sort_array(collect_list(struct(game_date, {GAME_ID}))).{GAME_ID} AS failed_game_ids",
        )


def raw_log(warehouse: Warehouse) -> CommitLog:
    """Return the log of box scores fetched by nightly runs, stored as JSON Lines files that the batch load can read."""
    return CommitLog(warehouse.spark, warehouse.root / RAW_LOG.name, RAW_LOG)


def run_nightly(
    feed: RawInput,
    warehouse: Warehouse,
    topic: Topic,
    scan: ScanConfig,
    source_layout: str = STAR,
    run_id: str | None = None,
) -> NightlyRun:
    """Load games that are new to ``source_layout`` into all layouts. A game missing from the feed does not fail the run.

    Rerunning after an interruption creates no duplicates, even if the feed has grown. Previously published events are
    loaded first, so their games are no longer new, and no payload is logged twice. Event ids are derived from the game
    and its payload, so duplicate events in the topic can be identified as retries.
    """
    spark = warehouse.spark
    fetched_log = raw_log(warehouse)
    consumer = Consumer(topic, warehouse)
    producer = Producer(topic, NIGHTLY_PRODUCER, run_id or f"nightly-{uuid4()}")
    # Payloads are logged before they are published, so there can be no backlog unless the log exists.
    if fetched_log.folder.exists():
        consumer.run()
    discovery = Discovery(feed.season_files, warehouse.view(source_layout), scan)
    with Staging(spark) as staging:
        new_games = staging.stage(discovery.new_games())
        candidate_rows = staging.stage(_parse_candidate_rows(feed.lines, new_games))
        valid_rows = box_scores.get_valid_records(candidate_rows).filter(
            f"{GAME_ID} = wanted_id"
        )
        payload_keys = staging.stage(
            aggregate(valid_rows, [GAME_ID], "max(line_id) AS line_id")
        )
        # Events follow the fetch order and reference the raw log, which has one line per game, as their source.
        fetched_rows = valid_rows.join(payload_keys, [GAME_ID, "line_id"])
        log_path = literal(fetched_log.folder.path)
        log_rows = with_columns(
            fetched_rows,
            payload_line="line_id",
            line_id="fetch_order",
            source_file=log_path,
        )
        fetched_ids = payload_keys.selectExpr(f"{GAME_ID} AS game_id")
        listings = bloom_semi_join(
            listing_rows(feed.season_files), fetched_ids, "game_id"
        )
        events = staging.stage(records.complete(log_rows, listings))

        games, counts = Staging(spark).stage_measured(
            _outcomes(new_games, events),
            new_games="count(*)",
            downloaded_games="count(line_id)",
            failed_games="count(*) - count(line_id)",
            streamed_events="coalesce(sum(streamed_events), 0)",
            fetched_until="max(IF(line_id IS NULL, NULL, game_date))",
        )
        actions = [partial(discovery.counts, counts.pop("fetched_until"))]
        if counts["downloaded_games"]:
            rejected_rows = (
                box_scores.get_rejected_records(candidate_rows)
                .join(payload_keys, "line_id", "left_semi")
                .distinct()
            )
            actions.append(
                partial(
                    warehouse.quarantine.upsert, box_scores.QUARANTINE, rejected_rows
                )
            )
            actions.append(
                partial(
                    _log_and_send,
                    feed.lines.join(payload_keys, "line_id"),
                    events,
                    fetched_log,
                    producer,
                )
            )
        counts = {**run_concurrently(spark, actions)[0], **counts}
    consumer.run()
    log.info("nightly run: %s", counts)
    if counts["stranded_games"]:
        log.warning(
            "the cap left %d games behind the watermark; run a catch-up",
            counts["stranded_games"],
        )
    return NightlyRun(producer.run_id, discovery, games, counts)


def _log_and_send(
    payloads: DataFrame, events: DataFrame, fetched_log: CommitLog, producer: Producer
) -> None:
    label = f"{producer.run_id} {uuid4()}"
    logged_games = fetched_log.read_index(LOGGED_GAMES)
    new_payloads = payloads.selectExpr("*", _PAYLOAD_DIGEST).join(
        logged_games, list(LOGGED_GAMES.columns), "left_anti"
    )
    lines = new_payloads.selectExpr(r"translate(body, '\r\n', '  ') AS body")
    fetched_log.append(
        lines, label, index=new_payloads.selectExpr(*LOGGED_GAMES.columns)
    )
    event_key_expr = f"concat_ws(':', {GAME_ID}, payload_digest, number_in_line)"
    producer.topic.send(
        producer.messages(
            records.numbered(events), event_key_expr, source_line="number_in_line"
        ),
        label,
    )


def _parse_candidate_rows(lines: DataFrame, new_games: DataFrame) -> DataFrame:
    """Parse and validate the lines that reference a new game. Only game ids are extracted from the other lines."""
    game_refs = box_scores.parse_lines(lines).selectExpr(
        *lines.columns, "explode(array_distinct(map_values(game.gameId))) AS wanted_id"
    )
    matched_lines = game_refs.join(
        new_games.selectExpr(f"{GAME_ID} AS wanted_id", "fetch_order"), "wanted_id"
    )
    return box_scores.validate_lines(matched_lines.selectExpr("*", _PAYLOAD_DIGEST))


def _outcomes(new_games: DataFrame, events: DataFrame) -> DataFrame:
    stat_lines = aggregate(
        events,
        [*STAT_LINE_KEY, "payload_line"],
        "count(*) AS events",
        "max_by(points, row_key) AS points",
    )
    agg_exprs = (
        "sum(events) AS streamed_events",
        "count(*) AS loaded_rows",
        "sum(points) AS loaded_points",
    )
    return new_games.join(
        aggregate(stat_lines, [GAME_ID, "payload_line"], *agg_exprs), GAME_ID, "left"
    ).selectExpr(
        GAME_ID,
        "game_date",
        "IF(payload_line IS NULL, 'failed', 'streamed') AS status",
        "payload_line AS line_id",
        *(
            f"coalesce({name}, 0) AS {name}"
            for name in ("streamed_events", "loaded_rows", "loaded_points")
        ),
    )
