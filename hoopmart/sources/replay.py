"""Replay archived messages as a stream for jobs that depend on arrival order."""

from __future__ import annotations

import re
import time
from collections.abc import Sequence

from pyspark.sql import DataFrame

from hoopmart.sources.topics import FolderTopic
from hoopmart.storage.paths import PARQUET_CODEC, Folder, write_new


def replay(
    messages: DataFrame, order_by: Sequence[str], topic: FolderTopic
) -> FolderTopic:
    """Write messages unchanged to a new topic so they are consumed in the given order, regardless of batch size.

    Messages are written in parallel as range partitions. The file stream source orders files by modification time, so
    those timestamps are then set to match the range order.
    """
    folder = Folder(topic.spark, topic.path)
    staging_dir = folder.draft_name()
    sorted_messages = messages.orderBy(*order_by).select(*topic.table.columns)
    write_new(
        sorted_messages,
        folder / staging_dir,
        maxRecordsPerFile=topic.messages_per_file,
        compression=PARQUET_CODEC,
    )
    part_files = sorted(
        folder.names(f"{staging_dir}/part-*"), key=_parse_part_file_numbers
    )
    for mtime, name in enumerate(part_files, int(time.time()) - len(part_files)):
        folder.set_time(f"{staging_dir}/{name}", mtime)
    folder.publish(staging_dir, "replayed")
    return topic


def _parse_part_file_numbers(name: str) -> list[int]:
    return [int(number) for number in re.match(r"part-(\d+)-.*c(\d+)\.", name).groups()]
