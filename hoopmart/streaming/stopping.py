"""Stop a streaming query when its topic is idle, or from inside a micro-batch."""

from __future__ import annotations

import logging
from collections.abc import Callable
from threading import Thread
from typing import NoReturn

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener
from pyspark.sql.streaming.listener import (
    QueryIdleEvent,
    QueryProgressEvent,
    QueryStartedEvent,
    QueryTerminatedEvent,
)

log = logging.getLogger(__name__)

_IDLE_EVENT_INTERVAL = "spark.sql.streaming.noDataProgressEventInterval"
_STOP_TIMEOUT_MILLISECONDS = 60_000


class IdleStop(StreamingQueryListener):
    """Stops a query after ``max_idle_polls`` consecutive polls find no messages."""

    def __init__(self, spark: SparkSession, max_idle_polls: int):
        self._session = spark
        self._polls = max_idle_polls
        self._idle_polls = 0
        self._query: StreamingQuery | None = None

    def watch(self, start_query: Callable[[], StreamingQuery]) -> StreamingQuery:
        """Start and monitor the query, with an event for every idle poll instead of Spark's one per ten seconds."""
        original_interval = self._session.conf.get(_IDLE_EVENT_INTERVAL)
        self._session.conf.set(_IDLE_EVENT_INTERVAL, "0")
        try:
            self._query = start_query()
        finally:
            self._session.conf.set(_IDLE_EVENT_INTERVAL, original_interval)
        self._session.streams.addListener(self)
        return self._query

    def onQueryStarted(self, event: QueryStartedEvent) -> None:
        """Do nothing; the listener is registered after the monitored query has started."""

    def onQueryProgress(self, event: QueryProgressEvent) -> None:
        if str(event.progress.runId) == self._query.runId:
            self._idle_polls = 0

    def onQueryIdle(self, event: QueryIdleEvent) -> None:
        if str(event.runId) != self._query.runId:
            return
        self._idle_polls += 1
        # Listener events are asynchronous, so new messages may have arrived since this one was emitted.
        if (
            self._idle_polls >= self._polls
            and self._query.isActive
            and not self._query.status["isDataAvailable"]
        ):
            log.info("stopping after %d idle polls", self._idle_polls)
            self._query.stop()

    def onQueryTerminated(self, event: QueryTerminatedEvent) -> None:
        if str(event.runId) == self._query.runId:
            self._session.streams.removeListener(self)


def stop_within_batch(spark: SparkSession, query_id: str) -> NoReturn:
    """Stop the query from a ``foreachBatch`` callback without failing it or committing the current batch.

    Spark commits a batch when the callback returns and fails the query when it raises. This function therefore blocks
    the query thread until the stop interrupts it, as it would any Spark action. The next run replays the batch.
    """
    jvm_sleep = spark._jvm.java.lang.Thread.sleep
    Thread(target=spark.streams.get(query_id).stop, daemon=True).start()
    jvm_sleep(_STOP_TIMEOUT_MILLISECONDS)
    raise TimeoutError(f"query {query_id} did not stop")
