"""Commands that load and maintain the warehouse and track downloads."""

from __future__ import annotations

import sys
from argparse import Namespace

from pyspark.sql import SparkSession

from hoopmart.cli import options
from hoopmart.cli.options import (
    Command,
    at_least,
    print_or_save,
    print_report,
    boolean_flag,
)
from hoopmart.ingest.export import export_lines
from hoopmart.ingest.records import RawInput
from hoopmart.plans import backfill, batch, downloads, summaries
from hoopmart.plans.bucketing import BucketedStar
from hoopmart.plans.bulk_download import BoxScoreArchive
from hoopmart.plans.listing_archive import (
    FIRST_YEAR,
    LAST_YEAR,
    ListingArchive,
    season_slices,
)
from hoopmart.sources.dataset import Dataset
from hoopmart.storage.store import TableStore
from hoopmart.tables import DOCUMENTS
from hoopmart.warehouse import DOCUMENT, LAYOUTS, Warehouse


def adopt(spark: SparkSession, args: Namespace) -> None:
    """Initialize a warehouse from a dataset's existing tables, by default without copying them."""
    dataset = Dataset(spark, args.dataset)
    existing_tables = [
        table
        for layout in LAYOUTS.values()
        for table in layout.TABLES
        if dataset.has(table)
    ]
    Warehouse(spark, args.warehouse).adopt(dataset, existing_tables, args.copy)


def load(spark: SparkSession, args: Namespace) -> None:
    """Load raw box scores into one or all layouts and print a summary of each layout's contents."""
    if args.dry_run:
        print_or_save(
            batch.dry_run(options.lines(spark, args), args.limit, args.strict)
        )
        return
    if not args.warehouse:
        raise options.UsageError("give --warehouse or --dry-run")
    warehouse = Warehouse(spark, args.warehouse)
    print_report(
        batch.load(
            options.read_raw_input(spark, args), warehouse, args.layout, args.limit
        )
    )
    print_or_save(warehouse.holdings(args.layout))


def recurring_batch(spark: SparkSession, args: Namespace) -> None:
    """Load raw box scores, then rebuild the summaries."""
    raw = None if args.skip_load else options.read_raw_input(spark, args)
    warehouse = Warehouse(spark, args.warehouse)
    print_report(
        batch.recurring_batch(raw, warehouse, args.layout, not args.skip_summaries)
    )


def refresh_summaries(spark: SparkSession, args: Namespace) -> None:
    """Refresh the team-game and player-season summaries."""
    warehouse = Warehouse(spark, args.warehouse)
    refresh = (
        summaries.refresh_incrementally
        if args.incremental
        else summaries.refresh_summaries
    )
    refresh(warehouse)
    if args.documents:
        summaries.merge_document_summaries(
            warehouse.store(DOCUMENT).read(DOCUMENTS), warehouse.summaries
        )
    if args.validate:
        print_or_save(summaries.summary_counts(warehouse))


def bucket(spark: SparkSession, args: Namespace) -> None:
    """Create or refresh the bucketed copy of facts and games that reports and summaries join without a shuffle."""
    print_report(BucketedStar(Warehouse(spark, args.warehouse)).refresh(args.buckets))


def backfill_seasons(spark: SparkSession, args: Namespace) -> None:
    """Backfill missing seasons on stored games."""
    print_or_save(
        backfill.backfill_seasons(
            options.season_files(spark, args), Warehouse(spark, args.warehouse)
        ),
        args.save,
    )


def export(spark: SparkSession, args: Namespace) -> None:
    """Export the star schema's games as raw JSON lines."""
    export_lines(Warehouse(spark, args.warehouse).view(), args.output)


def write_listings(spark: SparkSession, args: Namespace) -> None:
    """Write one listing per season and season type, skipping those already written."""
    years = (
        [int(args.season[:4])]
        if args.season
        else range(args.start_year, args.end_year + 1)
    )
    slices = season_slices(spark, years, args.season_types)
    archive = ListingArchive(spark, args.output)
    archive.write(options.season_files(spark, args), slices)
    print_or_save(archive.counts(slices).orderBy("listing_name"))


def download(spark: SparkSession, args: Namespace) -> None:
    """Archive every listed game from a box-score feed and update the manifest and failed-game list."""
    feed = RawInput(options.lines(spark, args), options.season_files(spark, args))
    scope = (args.start_year, args.end_year, args.season_types)
    archive = BoxScoreArchive(spark, args.output)
    print_report(
        archive.download(
            feed, options.failed_lines(spark, args), *scope, args.resume
        ).report
    )


def manifest(spark: SparkSession, args: Namespace) -> int:
    """Rebuild the manifest of expected, completed and failed games; exit with 1 if no game is listed."""
    try:
        downloads.rebuild_manifest(*_read_download_inputs(spark, args))
    except downloads.NoListedGamesError as error:
        print(error, file=sys.stderr)
        return downloads.NO_SLICES
    return 0


def status(spark: SparkSession, args: Namespace) -> int:
    """Print download status per season slice; exit with 0 if all are complete, 2 if not, and 1 if none exist."""
    inputs = options.season_files(spark, args), options.lines(spark, args)
    slices = downloads.download_status(*inputs, args.season, args.season_types)
    print_or_save(slices.orderBy("season_label", "season_type"))
    return downloads.exit_code(slices)


def download_plan(spark: SparkSession, args: Namespace) -> None:
    """List the games pending download."""
    print_or_save(
        downloads.download_plan(*_read_download_inputs(spark, args)), args.save
    )


def _read_download_inputs(spark: SparkSession, args: Namespace) -> tuple:
    readers = (options.season_files, options.lines, options.failed_lines)
    return *(read(spark, args) for read in readers), TableStore(spark, args.output)


_LOAD_OPTIONS = {**options.RAW_INPUT, **options.LAYOUT}
_YEAR_OPTIONS = {
    "--start-year": {"type": int, "default": FIRST_YEAR},
    "--end-year": {"type": int, "default": LAST_YEAR},
}
_DOWNLOAD_OPTIONS = {
    **options.LINES,
    **options.LISTINGS,
    **options.FAILED,
    **options.OUTPUT,
}

COMMANDS = (
    Command(
        adopt,
        {
            **options.WAREHOUSE,
            "--dataset": {"required": True, "help": "folder of Parquet tables"},
            "--copy": boolean_flag(
                "write them as partitions, so that later jobs read only what they need"
            ),
        },
    ),
    Command(
        load,
        {
            **_LOAD_OPTIONS,
            **options.LIMIT,
            "--warehouse": {"help": "the warehouse's root folder"},
            "--dry-run": boolean_flag("only count what the input holds"),
        },
    ),
    Command(
        recurring_batch,
        {
            **_LOAD_OPTIONS,
            **options.WAREHOUSE,
            "--skip-load": boolean_flag("only rebuild the summaries"),
            "--skip-summaries": boolean_flag("only load"),
        },
    ),
    Command(
        refresh_summaries,
        {
            **options.WAREHOUSE,
            "--incremental": boolean_flag(
                "recompute only the games loaded since the last refresh"
            ),
            "--documents": boolean_flag(
                "also merge the summaries of the document layout"
            ),
            "--validate": boolean_flag("print each summary's rows and points"),
        },
    ),
    Command(
        bucket,
        {
            **options.WAREHOUSE,
            "--buckets": {"type": at_least(1), "help": "by default set by the size"},
        },
    ),
    Command(
        backfill_seasons, {**options.WAREHOUSE, **options.LISTINGS, **options.RESULT}
    ),
    Command(export, {**options.WAREHOUSE, **options.OUTPUT}),
    Command(
        write_listings,
        {
            **options.LISTINGS,
            **options.OUTPUT,
            **options.SEASON,
            **options.TYPES,
            **_YEAR_OPTIONS,
        },
    ),
    Command(
        download,
        {
            **_DOWNLOAD_OPTIONS,
            **options.TYPES,
            **_YEAR_OPTIONS,
            "--resume": boolean_flag("skip the archived games"),
        },
    ),
    Command(manifest, _DOWNLOAD_OPTIONS),
    Command(
        status, {**options.LINES, **options.LISTINGS, **options.SEASON, **options.TYPES}
    ),
    Command(download_plan, {**_DOWNLOAD_OPTIONS, **options.RESULT}),
)
