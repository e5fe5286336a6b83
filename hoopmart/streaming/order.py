"""A total ordering of a topic's messages, which determines the latest one regardless of how partitions interleave.

Offsets only order messages within a partition, and timestamps may be out of order. Each partition therefore has a
*clock*: the running maximum of its message timestamps. Messages are sorted by clock, then partition, then offset. This
preserves per-partition order, and a message's sort key is unaffected by later messages or other partitions.

A topic with a ``msg_partition`` column must deliver each partition in offset order, as a broker does. A topic
without that column is ordered by offset alone, and its batches may arrive in any order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from hoopmart.functions.text import literal
from hoopmart.operators.frames import aggregate
from hoopmart.operators.merge import SOURCE_ORDER, source_order
from hoopmart.operators.ordered import OrderedGroups
from hoopmart.storage.staging import Staging

PARTITION_COLUMN = "msg_partition"

# Read position of each partition: [last offset, clock in microseconds].
Positions = dict[str, list[int]]

_MESSAGE_TIME_EXPR = "coalesce(unix_micros(msg_time), 0)"


def needs_sequencing(messages: DataFrame) -> bool:
    return PARTITION_COLUMN in messages.columns and SOURCE_ORDER not in messages.columns


def with_source_order(messages: DataFrame) -> DataFrame:
    """Add the partition and ``source_order`` columns if missing. They are computed per row, so this works on streams.

    Unless ``sequence_messages`` has been applied, each message's timestamp replaces the partition clock. The order
    is the same as long as timestamps never decrease within a partition, as when the broker assigns them.
    """
    if SOURCE_ORDER in messages.columns:
        return messages
    if PARTITION_COLUMN in messages.columns:
        return messages.selectExpr(
            "*", source_order(_MESSAGE_TIME_EXPR, PARTITION_COLUMN, "msg_offset")
        )
    return messages.selectExpr(
        "*", f"0 AS {PARTITION_COLUMN}", source_order("msg_offset", "0", "msg_offset")
    )


def sequence_messages(
    messages: DataFrame, positions: Positions, staging: Staging
) -> DataFrame:
    """Filter a staged batch to the messages past their partition's position and add their ``source_order``.

    A skewed partition is split into offset ranges, so that its clock is not computed by a single task.
    """
    position_rows = (
        f"({literal(partition)}, {offset}L, {clock}L)"
        for partition, (offset, clock) in positions.items()
    )
    positions_sql = f"VALUES {', '.join(position_rows) or '(string(NULL), 0L, 0L)'} AS reached(lane, last_offset, last_clock)"
    with_positions = messages.selectExpr(
        "*", _build_topic_partition_expr(messages)
    ).join(messages.sparkSession.sql(positions_sql), "lane", "left")
    unread = with_positions.filter("last_offset IS NULL OR msg_offset > last_offset")
    with_clock = (
        OrderedGroups.of(unread, ["lane"], ["msg_offset"], staging)
        .running_maxima(clock=_MESSAGE_TIME_EXPR)
        .rows
    )
    input_cols = (name for name in messages.columns if name != SOURCE_ORDER)
    return with_clock.selectExpr(
        *input_cols,
        source_order("greatest(clock, last_clock)", PARTITION_COLUMN, "msg_offset"),
    )


def advance_positions(messages: DataFrame, positions: Positions) -> Positions:
    """Return the partition positions after consuming the given sequenced messages."""
    end_positions = aggregate(
        messages,
        [_build_topic_partition_expr(messages)],
        "max(msg_offset)",
        f"max({SOURCE_ORDER}.major)",
    ).collect()
    return positions | {
        partition: max(position, positions.get(partition, position))
        for partition, *position in end_positions
    }


def _build_topic_partition_expr(messages: DataFrame) -> str:
    """Build the topic-partition key expression. Changelog topics are read together, and each has its own partitions."""
    return f"concat_ws('/', {'topic' if 'topic' in messages.columns else 'NULL'}, {PARTITION_COLUMN}) AS lane"
