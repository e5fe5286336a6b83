"""Tests for broadcast and staging behavior when preparing raw input."""

from dataclasses import replace

from tests.builders import (
    entry,
    make_box_score_line,
    make_schedule_entry,
    make_raw_input,
    rows,
)
from tests.execution import get_executed_plan


def test_listings_are_not_broadcast_when_size_is_underestimated(spark, tmp_path):
    session = spark.newSession()
    path = str(tmp_path / "listings")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "64k")
    schedule = [make_schedule_entry(f"00224{game:05d}") for game in range(10_000)]
    raw = make_raw_input(
        session, make_box_score_line(entry(), entry(team=20)), schedule=schedule
    )
    raw.season_files.write.parquet(path)
    records_df = replace(raw, season_files=session.read.parquet(path)).records()
    assert [node.name for node in get_executed_plan(records_df).find("Join")] == [
        "ShuffledHashJoinExec"
    ]
    assert rows(records_df, "season_label", "metadata_exact") == [
        ("2024-25", False),
        ("2024-25", True),
    ]


def test_parsed_records_are_staged_with_table_compression_codec(spark):
    with make_raw_input(spark, make_box_score_line(entry())).parsed() as parsed:
        assert {path.split(".")[-2] for path in parsed.checked.inputFiles()} == {"zstd"}
