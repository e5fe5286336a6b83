"""Readers that load raw files into DataFrames matching the raw table schemas."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from hoopmart.operators.frames import aggregate
from hoopmart.operators.ordered import OrderedGroups
from hoopmart.storage.staging import stage
from hoopmart.tables import CONFERENCES


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a JSON Lines file, directory or glob, assigning a 1-based ``line_id`` ordered by file path, then position.

    Large files are read in parallel splits. Only one row per split is sorted to compute the splits' line offsets.
    """
    split_key = ["source_file", "split_start"]
    lines = stage(
        spark.read.text(path, recursiveFileLookup=True).selectExpr(
            "_metadata.file_path AS source_file",
            "_metadata.file_block_start AS split_start",
            "monotonically_increasing_id() AS scan_id",
            "value AS body",
        )
    )
    split_stats = aggregate(
        lines, split_key, "count(*) AS lines", "max(scan_id) AS last_scan_id"
    )
    split_offsets = (
        OrderedGroups.of(split_stats, [], split_key)
        .running_totals(last_line_id="lines")
        .rows
    )
    return lines.join(stage(split_offsets), split_key).selectExpr(
        "last_line_id - (last_scan_id - scan_id) AS line_id", "source_file", "body"
    )


def read_season_files(spark: SparkSession, path: str) -> DataFrame:
    """Recursively read the ``games_*`` files under a path, assigning a 1-based ``file_id`` ordered by file path.

    Spark's scan skips empty files, which must be preserved here, so the contents are left joined to the file listing.
    """
    files = spark.read.text(
        path, wholetext=True, recursiveFileLookup=True, pathGlobFilter="games_*"
    )
    uris = pa.array(sorted(files.inputFiles()), pa.string())
    file_listing = spark.createDataFrame(
        pa.table(
            {"file_id": pa.array(range(1, len(uris) + 1), pa.int64()), "uri": uris}
        )
    )
    # Normalize the join key: the listing and file metadata format an empty URI authority differently
    # (file:/a vs. file:///a).
    build_path_expr = "regexp_replace({}, '^([^/]+:)///', '$1/') AS path".format
    contents = files.selectExpr(build_path_expr("_metadata.file_path"), "value AS body")
    with_contents = file_listing.selectExpr("file_id", build_path_expr("uri")).join(
        contents, "path", "left"
    )
    return with_contents.selectExpr(
        "file_id",
        "regexp_extract(path, '(.*)/', 1) AS folder",
        "substring_index(path, '/', -1) AS file_name",
        "coalesce(body, '') AS body",
    )


def read_id_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the lines of a text file of game ids, such as the list of failed downloads."""
    return spark.read.text(path).selectExpr("value AS body")


def read_conferences(spark: SparkSession, path: str) -> DataFrame:
    """Read the league's tricode-to-conference mapping from a CSV file with a header."""
    return spark.read.csv(
        path, CONFERENCES.schema, header=True, enforceSchema=False, mode="FAILFAST"
    )
