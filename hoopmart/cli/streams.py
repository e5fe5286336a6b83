"""Commands that produce and consume events."""

from __future__ import annotations

from argparse import Namespace
from datetime import timedelta

from pyspark.sql import SparkSession

from hoopmart.cli import options
from hoopmart.cli.options import (
    Command,
    at_least,
    print_or_save,
    print_report,
    boolean_flag,
)
from hoopmart.ingest.records import RawInput
from hoopmart.plans import stream_files as route
from hoopmart.plans.discovery import MODES, Discovery, ScanConfig
from hoopmart.plans.nightly import run_nightly
from hoopmart.sources.topics import open_topic
from hoopmart.streaming import corrections, dashboard, routing, screening, totals
from hoopmart.streaming.consumer import Consumer
from hoopmart.streaming.jobs import TriggerConfig, StreamJob
from hoopmart.streaming.producer import DEFAULT_PRODUCER, Producer
from hoopmart.tables import CHANGELOG
from hoopmart.warehouse import ALL_LAYOUTS, STAR, Warehouse

RUNNING_TOTALS = {
    "team-game-totals": totals.TEAM_GAME_TOTALS,
    "team-totals": totals.TEAM_TOTALS,
    "player-totals": totals.PLAYER_TOTALS,
    "team-reach": totals.TEAM_REACH,
    "ingest-windows": totals.INGEST_WINDOWS,
}
DASHBOARDS = {
    "team-board": dashboard.TEAM_LEADERBOARD,
    "player-leaders": dashboard.PLAYER_LEADERBOARD,
}
EVENT_JOBS = {
    "corrected-totals": corrections.CorrectedTotals,
    "scoreboard": corrections.Scoreboard,
    "validate": routing.Validator,
    "flatten": routing.Flattener,
    "dedupe": routing.Deduplicator,
    "sequence": routing.Sequencer,
}


def publish(spark: SparkSession, args: Namespace) -> None:
    """Publish one event per raw box-score record to a topic."""
    raw = options.read_raw_input(spark, args)
    quarantine = Warehouse(spark, args.warehouse).quarantine
    print_report(
        route.publish_files(
            raw, _build_producer(spark, args), quarantine, args.start_event, args.limit
        )
    )


def consume(spark: SparkSession, args: Namespace) -> None:
    """Load a topic's valid events into one or all layouts and print a run report."""
    topic = open_topic(spark, args.topic)
    warehouse = Warehouse(spark, args.warehouse)
    consumer = Consumer(
        topic,
        warehouse,
        args.layout,
        _build_batch_config(args),
        group=args.group,
        limit=args.limit,
    )
    try:
        consumer.run()
    finally:
        print_report(consumer.report())


def screen(spark: SparkSession, args: Namespace) -> None:
    """Deduplicate retried messages with bounded state, route late messages separately, and print counts per route."""
    delay = timedelta(seconds=args.allowed_delay)
    print_report(
        screening.Screener(
            open_topic(spark, args.topic), args.output, _build_batch_config(args), delay
        )
        .run()
        .report()
    )


def stream_files(spark: SparkSession, args: Namespace) -> None:
    """Publish raw box scores as events and load them from the topic."""
    raw = options.read_raw_input(spark, args)
    warehouse = Warehouse(spark, args.warehouse)
    print_report(
        route.stream_files(
            raw,
            _build_producer(spark, args),
            warehouse,
            args.layout,
            args.limit,
            args.batch_size,
        )
    )


def nightly(spark: SparkSession, args: Namespace) -> None:
    """Discover games missing from the warehouse, then log, publish and load their box scores."""
    scan_config = ScanConfig(
        args.mode,
        args.start_year,
        args.end_year,
        args.lookback_years,
        (*args.season_types,),
        args.max_new_games,
    )
    warehouse = Warehouse(spark, args.warehouse)
    if args.dry_run:
        print_or_save(
            Discovery(
                options.season_files(spark, args),
                warehouse.view(args.source_layout),
                scan_config,
            ).preview()
        )
        return
    topic = open_topic(spark, args.topic or warehouse.root / "nightly_events")
    feed = RawInput(options.lines(spark, args), options.season_files(spark, args))
    print_or_save(
        run_nightly(
            feed, warehouse, topic, scan_config, args.source_layout, args.run_id
        ).report()
    )


def live(spark: SparkSession, args: Namespace) -> None:
    """Update a live table from a topic and print it once the topic is drained."""
    print_or_save(_build_stream_job(spark, args).run().result(), args.save)


def dashboard_payload(spark: SparkSession, args: Namespace) -> None:
    """Apply the changelog topics to the dashboard state and print the full payload as one JSON object."""
    topic = open_topic(spark, args.topic, CHANGELOG)
    job = dashboard.Dashboard(
        options.conferences(spark, args), topic, args.output, _build_batch_config(args)
    )
    print_or_save(job.result() if args.no_read else job.run().result())


def _build_stream_job(spark: SparkSession, args: Namespace) -> StreamJob:
    if args.job == "dashboard-state":
        return dashboard.DashboardState(
            open_topic(spark, args.topic, CHANGELOG),
            args.output,
            _build_batch_config(args),
        )
    common_args = (
        open_topic(spark, args.topic),
        args.output,
        _build_batch_config(args),
    )
    if args.job in RUNNING_TOTALS:
        changelog = (
            open_topic(spark, args.changelog, CHANGELOG) if args.changelog else None
        )
        return totals.RunningTotals(RUNNING_TOTALS[args.job], *common_args, changelog)
    if args.job in DASHBOARDS:
        return dashboard.LiveLeaderboard(
            DASHBOARDS[args.job], options.conferences(spark, args), *common_args
        )
    return EVENT_JOBS[args.job](*common_args)


def _build_producer(spark: SparkSession, args: Namespace) -> Producer:
    producer_kwargs = {"run_id": args.run_id} if args.run_id else {}
    return Producer(
        open_topic(spark, args.topic), args.producer_name, **producer_kwargs
    )


def _build_batch_config(args: Namespace) -> TriggerConfig:
    stop_when_drained = not args.follow and args.idle_polls is None
    return TriggerConfig(
        args.batch_size,
        args.flush_interval,
        stop_when_drained,
        args.batch_bytes,
        args.idle_polls,
    )


_TOPIC_OPTIONS = {
    "--topic": {
        "required": True,
        "help": "kafka://host:port/name or [partitioned:|kept:|placed:]folder",
    }
}
_BATCH_SIZE_OPTIONS = {
    "--batch-size": {
        "type": at_least(1),
        "help": "most messages that a consumer writes at once",
    }
}
_BATCHING_OPTIONS = {
    **_BATCH_SIZE_OPTIONS,
    "--batch-bytes": {
        "type": at_least(1),
        "help": "most bytes to read at once; by default 64 MB for each core",
    },
    "--follow": boolean_flag("keep running when the topic is drained"),
    "--idle-polls": {
        "type": at_least(1),
        "help": "follow the topic until so many polls in a row find nothing",
    },
    "--flush-interval": {
        "type": at_least(0, float),
        "default": TriggerConfig.flush_interval,
        "help": "seconds between batches",
    },
}
_PRODUCER_OPTIONS = {
    **options.RAW_INPUT,
    **options.WAREHOUSE,
    **options.LIMIT,
    **_TOPIC_OPTIONS,
    "--producer-name": {"default": DEFAULT_PRODUCER},
    "--run-id": {
        "help": "names this run; give the same one to repeat a run that stopped"
    },
}

COMMANDS = (
    Command(
        publish,
        {
            **_PRODUCER_OPTIONS,
            "--start-event": {
                "type": at_least(0),
                "default": 0,
                "help": "events to skip",
            },
        },
    ),
    Command(
        consume,
        {
            **_TOPIC_OPTIONS,
            **options.WAREHOUSE,
            **options.LAYOUT,
            **_BATCHING_OPTIONS,
            "--group": {
                "default": "",
                "help": "runs of one group resume where the last one ended",
            },
            "--limit": {
                "type": at_least(0),
                "help": "stop after exactly this many messages",
            },
        },
    ),
    Command(
        screen,
        {
            **_TOPIC_OPTIONS,
            **options.OUTPUT,
            **_BATCHING_OPTIONS,
            "--allowed-delay": {
                "type": at_least(0),
                "default": screening.ALLOWED_DELAY.seconds,
                "help": "seconds from sending to arrival beyond which a message is late",
            },
        },
    ),
    Command(
        stream_files, {**_PRODUCER_OPTIONS, **options.LAYOUT, **_BATCH_SIZE_OPTIONS}
    ),
    Command(
        nightly,
        {
            **options.LINES,
            **options.LISTINGS,
            **options.WAREHOUSE,
            **options.TYPES,
            "--topic": {
                "help": "kafka://host:port/name, or a folder; by default one in the warehouse"
            },
            "--source-layout": {
                "choices": ALL_LAYOUTS,
                "default": STAR,
                "help": "the layout that tells what is new",
            },
            "--mode": {
                "choices": MODES,
                "default": ScanConfig.mode,
                "help": "catch-up also finds late games",
            },
            "--run-id": {"help": "names this run in its events and report"},
            "--start-year": {
                "type": int,
                "help": "the first season to scan; open by default",
            },
            "--end-year": {
                "type": int,
                "help": "the last season to scan; open by default",
            },
            "--lookback-years": {
                "type": at_least(0),
                "default": ScanConfig.lookback_years,
            },
            "--max-new-games": {"type": at_least(0)},
            "--dry-run": boolean_flag("only tell what would be fetched"),
        },
    ),
    Command(
        dashboard_payload,
        {
            **_TOPIC_OPTIONS,
            **options.OUTPUT,
            **_BATCHING_OPTIONS,
            **options.CONFERENCES,
            "--no-read": boolean_flag(
                "print the current payload without reading the topics"
            ),
        },
    ),
    Command(
        live,
        {
            "job": {
                "choices": [
                    *RUNNING_TOTALS,
                    *DASHBOARDS,
                    *EVENT_JOBS,
                    "dashboard-state",
                ]
            },
            **_TOPIC_OPTIONS,
            **options.OUTPUT,
            **_BATCHING_OPTIONS,
            **options.CONFERENCES,
            **options.RESULT,
            "--changelog": {
                "help": "the topic that running totals send their changed rows to"
            },
        },
    ),
)
