"""Batch loads of raw files, optionally followed by a summary refresh."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from hoopmart.ingest import box_scores
from hoopmart.ingest.records import RawInput, numbered
from hoopmart.operators.frames import run_concurrently
from hoopmart.plans.summaries import refresh_summaries, summary_counts
from hoopmart.record import GAME_ID, STAT_LINE_KEY, PERSON_ID, TEAM_ID
from hoopmart.storage.staging import Staging, stage
from hoopmart.warehouse import Warehouse, resolve_layouts, upsert_records

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadReport:
    layouts: tuple[str, ...]
    records_read: int
    rejected: int


def dry_run(
    lines_df: DataFrame, limit: int | None = None, strict: bool = False
) -> DataFrame:
    """Return one row with the input's valid record, game, team and player counts, without accessing a warehouse."""
    valid_df = box_scores.get_valid_records(box_scores.validate_lines(lines_df, strict))
    if limit is not None:
        valid_df = numbered(
            stage(valid_df.selectExpr(*box_scores.ROW_ORDER, *STAT_LINE_KEY)),
            limit=limit,
        )
    return valid_df.selectExpr(
        "count(*) AS row_count",
        f"count(DISTINCT {GAME_ID}) AS games",
        f"count(DISTINCT {TEAM_ID}) AS teams",
        f"count(DISTINCT {PERSON_ID}) AS players",
        "current_timestamp() AS generated_at",
    )


def load(
    raw_input: RawInput,
    warehouse: Warehouse,
    layout: str = "all",
    limit: int | None = None,
) -> LoadReport:
    """Parse the input once, quarantine rejects and upsert the records (or the first ``limit``) into the layouts.

    Each layout is committed atomically. Loading is idempotent, so a rerun completes a partial load.
    Only the partitions of the loaded games and players are read and written.
    """
    layouts = resolve_layouts(layout)
    with raw_input.parsed() as parsed:
        records = (
            parsed.records
            if limit is None
            else stage(numbered(parsed.records, limit=limit))
        )
        load_tasks = [
            partial(_load_layout, warehouse, name, records) for name in layouts
        ]
        run_concurrently(
            warehouse.spark,
            [*load_tasks, partial(parsed.quarantine, warehouse.quarantine)],
        )
    records_read = (
        parsed.record_count if limit is None else min(limit, parsed.record_count)
    )
    report = LoadReport(layouts, records_read, parsed.reject_count)
    log.info("%s", report)
    return report


def recurring_batch(
    raw_input: RawInput | None,
    warehouse: Warehouse,
    layout: str = "all",
    refresh: bool = True,
) -> dict[str, int]:
    """Run the scheduled batch: load ``raw_input`` if provided, then rebuild the summaries if ``refresh`` is set.

    A failed load prevents the refresh. Returns the row count of each rebuilt summary.
    """
    if raw_input is not None:
        load(raw_input, warehouse, layout)
    if not refresh:
        return {}
    refresh_summaries(warehouse)
    counts = {
        summary.table_name: summary.row_count
        for summary in summary_counts(warehouse).collect()
    }
    log.info("summary rows: %s", counts)
    return counts


def _load_layout(warehouse: Warehouse, layout: str, records: DataFrame) -> None:
    with Staging(warehouse.spark) as staging, warehouse.store(layout).change() as txn:
        upsert_records(txn, layout, records, staging)
