"""Queries that produce, validate and consume events. Streams run until their topic is drained."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoopmart.functions.league import game_team_key
from hoopmart.functions.text import literal, lookup
from hoopmart.layouts import documents, graph
from hoopmart.operators.frames import aggregate, union_all, join_dimension
from hoopmart.operators.merge import LOAD_ORDER
from hoopmart.plans.stream_files import publish_files, stream_files
from hoopmart.queries.outcomes import DOCUMENT_VALUES, FACT_VALUES, with_action
from hoopmart.queries.sandbox import STORED_STAR, Sandbox
from hoopmart.record import GAME_ID, STAT_LINE_KEY, PERSON_ID, TEAM_ID, get_field_types
from hoopmart.reports.measures import HEADLINE_STATS, totals
from hoopmart.sources.replay import replay
from hoopmart.sources.topics import StreamSource
from hoopmart.streaming.consumer import Consumer
from hoopmart.streaming.events import PAYLOAD_FIELDS, parse_envelopes
from hoopmart.streaming.order import PARTITION_COLUMN
from hoopmart.streaming.producer import Producer
from hoopmart.streaming.routing import Deduplicator, Flattener, Validator
from hoopmart.streaming.screening import Screener
from hoopmart.tables import DOCUMENTS, FACTS
from hoopmart.warehouse import DOCUMENT, GRAPH, STAR, Warehouse

# Event limits for a staged rollout: a trial run, a larger run, then an unlimited run for the remainder.
ROLL_OUT_LIMITS = (100, 10_000, None)


def publish_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each raw record as a keyed JSON event with trace metadata, then read the events back from the topic."""
    data = Sandbox(spark, data_dir)
    producer = Producer(data.new_topic())
    publish_files(data.raw(), producer, data.warehouse().quarantine)
    field_names = (
        PERSON_ID,
        "display_name",
        "season_label",
        "game_date",
        "points",
        "source_row_hash",
    )
    return parse_envelopes(
        producer.topic.read(), {name: PAYLOAD_FIELDS[name] for name in field_names}
    ).selectExpr(
        "trace.source_line",
        "msg_key",
        "event_id",
        "event_type",
        "schema_version",
        "trace.producer_name",
        "trace.source_file",
        "payload.*",
        "msg_value",
    )


def resume_event_publishing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish events in three producer runs, each resuming where the previous one stopped, and summarize each run."""
    data = Sandbox(spark, data_dir)
    topic, start_event, runs = data.new_topic(), 0, []
    with data.raw().parsed() as parsed:
        for limit in ROLL_OUT_LIMITS:
            runs.append(Producer(topic).publish(parsed, start_event, limit))
            start_event += limit or 0

    record_key_expr = (
        f"concat_ws(':', {', '.join(f'payload.{name}' for name in STAT_LINE_KEY)})"
    )
    delivery_stats = aggregate(
        parse_envelopes(topic.read(), get_field_types(*STAT_LINE_KEY, "points")),
        ["trace.producer_run_id AS run_id"],
        "count(*) AS sent",
        f"min_by({record_key_expr}, trace.source_line) AS first_record",
        f"max_by({record_key_expr}, trace.source_line) AS last_record",
        "sum(payload.points) AS total_points",
    )
    run_values_sql = ", ".join(
        f"({literal(run.run_id)}, {run.start_event}L)" for run in runs
    )
    return (
        spark.sql(f"VALUES {run_values_sql} AS runs(run_id, start_event)")
        .join(delivery_stats, "run_id", "left")
        .fillna(0)
        .selectExpr(
            "start_event",
            "sent",
            "start_event + sent AS last_event_number",
            "first_record",
            "last_record",
            "total_points",
        )
    )


def validate_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store valid messages as records, dead-letter the rest, and return each message's validation result."""
    data = Sandbox(spark, data_dir)
    return Validator(data.events(), data.output).run().result().drop(PARTITION_COLUMN)


def flatten_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each event into the columns and grouping keys used by the streaming aggregations."""
    data = Sandbox(spark, data_dir)
    return Flattener(data.events(), data.output).run().result().drop(PARTITION_COLUMN)


def dedupe_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate messages caused by producer retries."""
    data = Sandbox(spark, data_dir)
    return (
        Deduplicator(data.events(), data.output).run().result().drop(PARTITION_COLUMN)
    )


def route_late_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate retries within one hour, route late events separately, and return each remaining message's route."""
    data = Sandbox(spark, data_dir)
    replayed_topic = replay(
        data.events().read(), ["msg_time", "msg_offset"], data.new_topic()
    )
    return Screener(replayed_topic, data.output).run().result().drop(PARTITION_COLUMN)


def consume_events_to_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the topic into the existing star schema and return each fact with its game fields and merge action."""
    data = Sandbox(spark, data_dir)
    warehouse = data.warehouse(*STORED_STAR)
    Consumer(data.events(), warehouse, STAR).run()
    stat_lines = join_dimension(
        with_action(warehouse.store(STAR), FACTS), warehouse.view().games, GAME_ID
    )
    return stat_lines.selectExpr(
        *FACT_VALUES, "game_type", "season_label", "game_date", "action"
    )


def resume_event_consumption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return consumer metrics and star schema totals after each of three rollout runs and a final idle run."""
    data = Sandbox(spark, data_dir)
    warehouse = data.warehouse(*STORED_STAR)
    topic = replay(data.events().read(), ["msg_offset"], data.new_topic())
    run_summaries = []
    for run_number, limit in enumerate((*ROLL_OUT_LIMITS, None), 1):
        report = (
            Consumer(topic, warehouse, STAR, group="roll-out", limit=limit)
            .run()
            .report()[STAR]
        )
        star = warehouse.view()
        metric_names = ("consumed", "loaded", "invalid", "first_offset", "last_offset")
        fact_totals = star.facts.selectExpr(
            "count(*) AS stored_facts", "coalesce(sum(points), 0) AS stored_points"
        )
        run_summary = fact_totals.select(
            F.lit(run_number).alias("run_number"),
            F.lit(report.stop_reason).alias("stop_reason"),
            *(
                F.lit(getattr(report, name)).cast("bigint").alias(name)
                for name in metric_names
            ),
            star.games.selectExpr("count(*)").scalar().alias("stored_games"),
            star.players.selectExpr("count(*)").scalar().alias("stored_players"),
            "*",
        )
        run_summaries.append(run_summary)
    return union_all(run_summaries)


def lines_from_stream(
    messages: DataFrame, name: str, warehouse: Warehouse
) -> DataFrame:
    """Load a ``StreamSource``-compatible stream into the star schema.

    Returns each stat line with the partition and offset of its latest message.
    """
    Consumer(StreamSource(messages, name), warehouse, STAR).run()
    star = warehouse.view()
    facts = warehouse.store(STAR).snapshot().read_with_order(FACTS)
    stat_lines = facts.join(star.players, PERSON_ID).join(star.teams, TEAM_ID)
    lineage = (
        f"{LOAD_ORDER}.minor AS {PARTITION_COLUMN}",
        f"{LOAD_ORDER}.step AS partition_offset",
    )
    return stat_lines.selectExpr(
        *STAT_LINE_KEY,
        *lineage,
        "points",
        "assists",
        "rebounds_total",
        "display_name",
        "team_tricode",
    )


def consume_events_to_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the topic into the existing collection and return each flattened document with its merge action."""
    data = Sandbox(spark, data_dir)
    warehouse = data.warehouse(DOCUMENTS)
    Consumer(data.events(), warehouse, DOCUMENT).run()
    return documents.flatten_documents(
        with_action(warehouse.store(DOCUMENT), DOCUMENTS)
    ).selectExpr(*DOCUMENT_VALUES, "action")


def consume_events_to_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the topic into the property graph and return its edges."""
    data = Sandbox(spark, data_dir)
    warehouse = data.warehouse()
    Consumer(data.events(), warehouse, GRAPH).run()
    return graph.edges(warehouse.store(GRAPH).snapshot())


def stream_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fan out one topic to all three layouts and return each layout's consumer counters and stored totals."""
    data = Sandbox(spark, data_dir)
    warehouse = data.warehouse()
    counters = Consumer(data.events(), warehouse).run().counters()

    def build_counter_expr(name: str) -> str:
        return f"bigint({lookup('layout', {layout: getattr(counts, name) for layout, counts in counters.items()})})"

    return warehouse.holdings().selectExpr(
        "layout",
        f"{build_counter_expr('consumed')} AS consumed",
        f"{build_counter_expr('invalid')} AS invalid",
        f"{build_counter_expr('loaded')} AS accepted",
        "stat_lines",
        "games",
        "teams",
        "players",
        "total_points",
        f"{build_counter_expr('flushes')} AS flushes",
    )


def stream_files_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw files through a topic into all layouts and return team-game totals from the document layout."""
    data = Sandbox(spark, data_dir)
    warehouse = data.warehouse()
    topic = data.new_topic()
    stream_files(data.raw(), Producer(topic), warehouse)

    group_cols = [
        GAME_ID,
        TEAM_ID,
        "game_type",
        "season_label",
        "game_date",
        "home_away",
    ]
    stat_lines = documents.flatten_documents(warehouse.store(DOCUMENT).read(DOCUMENTS))
    team_game_totals = aggregate(
        stat_lines,
        group_cols,
        "count(*) AS stat_lines",
        *totals(HEADLINE_STATS),
        f"{game_team_key(GAME_ID, TEAM_ID)} AS msg_key",
    )
    event_counts = aggregate(
        Consumer(topic, warehouse).receipts(),
        ["msg_key"],
        "sum(messages) AS events_consumed",
    )
    return team_game_totals.join(event_counts, "msg_key").selectExpr(
        *group_cols,
        "events_consumed",
        "stat_lines",
        *(f"total_{stat}" for stat in HEADLINE_STATS),
    )
