"""Shared CLI options and their input and output helpers."""

from __future__ import annotations

import json
import re
from argparse import ArgumentTypeError, Namespace
from collections.abc import Callable
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession

from hoopmart.functions.json_text import to_json_with_nulls
from hoopmart.functions.league import SEASON_TYPES
from hoopmart.ingest.records import RawInput
from hoopmart.plans.listing_archive import ListingArchive
from hoopmart.sources import files
from hoopmart.sources.dataset import Dataset
from hoopmart.tables import FAILED_GAME_LINES
from hoopmart.warehouse import ALL_LAYOUTS

Options = dict[str, dict]


class UsageError(Exception):
    """Raised when command-line options are missing or incompatible."""


@dataclass(frozen=True)
class Command:
    """A subcommand: a handler that may return an exit code, and the ``add_argument`` kwargs for each option."""

    run: Callable[[SparkSession, Namespace], int | None]
    options: Options

    @property
    def name(self) -> str:
        return self.run.__name__.replace("_", "-")


def at_least(minimum: int, number_type: type = int) -> Callable[[str], int | float]:
    def parse_number(text: str) -> int | float:
        if number_type(text) < minimum:
            raise ArgumentTypeError(f"must be at least {minimum}")
        return number_type(text)

    return parse_number


def season_label(text: str) -> str:
    if not re.fullmatch(r"[0-9]{4}-[0-9]{2}", text) or (int(text[:4]) + 1) % 100 != int(
        text[5:]
    ):
        raise ArgumentTypeError("must be a season such as 2024-25")
    return text


def boolean_flag(help_text: str) -> dict:
    return {"action": "store_true", "help": help_text}


DATASET: Options = {
    "--dataset": {
        "help": "folder of Parquet tables; supplies each input that is not given as files"
    }
}
LINES: Options = {
    **DATASET,
    "--lines": {"help": "box-score JSON-lines file, folder or glob"},
}
LISTINGS: Options = {
    **DATASET,
    "--listings": {"help": "folder with season listing files, or a listing archive"},
}
FAILED: Options = {
    **DATASET,
    "--failed": {"help": "text file with the ids of failed downloads"},
}
CONFERENCES: Options = {
    **DATASET,
    "--conferences": {"help": "CSV file with team_tricode and conference"},
}
RAW_INPUT: Options = {
    **LINES,
    **LISTINGS,
    "--strict": boolean_flag("fail at a malformed line instead of quarantining it"),
}
WAREHOUSE: Options = {
    "--warehouse": {"required": True, "help": "the warehouse's root folder"}
}
LAYOUT: Options = {"--layout": {"choices": [*ALL_LAYOUTS, "all"], "default": "all"}}
LIMIT: Options = {
    "--limit": {"type": at_least(0), "help": "take only this many records"}
}
SEASON: Options = {
    "--season": {"type": season_label, "help": "only this season, such as 2024-25"}
}
TYPES: Options = {
    "--season-types": {"nargs": "+", "choices": SEASON_TYPES, "default": SEASON_TYPES}
}
OUTPUT: Options = {"--output": {"required": True, "help": "the folder to write to"}}
RESULT: Options = {
    "--save": {
        "help": "write the result as Parquet to this new folder instead of printing it"
    }
}


def dataset(spark: SparkSession, args: Namespace, alternative_flag: str) -> Dataset:
    if not args.dataset:
        raise UsageError(f"give {alternative_flag} or --dataset")
    return Dataset(spark, args.dataset)


def lines(spark: SparkSession, args: Namespace) -> DataFrame:
    return (
        files.read_numbered_lines(spark, args.lines)
        if args.lines
        else dataset(spark, args, "--lines").lines()
    )


def season_files(spark: SparkSession, args: Namespace) -> DataFrame:
    if not args.listings:
        return dataset(spark, args, "--listings").season_files()
    archive = ListingArchive(spark, args.listings)
    return (
        archive.season_files()
        if archive.exists()
        else files.read_season_files(spark, args.listings)
    )


def failed_lines(spark: SparkSession, args: Namespace) -> DataFrame:
    if args.failed:
        return files.read_id_lines(spark, args.failed)
    return (
        Dataset(spark, args.dataset).failed_lines()
        if args.dataset
        else FAILED_GAME_LINES.empty(spark)
    )


def conferences(spark: SparkSession, args: Namespace) -> DataFrame:
    if args.conferences:
        return files.read_conferences(spark, args.conferences)
    return dataset(spark, args, "--conferences").conferences()


def read_raw_input(spark: SparkSession, args: Namespace) -> RawInput:
    return RawInput(lines(spark, args), season_files(spark, args), args.strict)


def print_or_save(df: DataFrame, output_path: str | None = None) -> None:
    """Print rows as JSON lines, one partition at a time, or write them as Parquet if ``output_path`` is set."""
    if output_path:
        df.write.parquet(output_path)
        return
    for row in df.selectExpr(to_json_with_nulls("struct(*)")).toLocalIterator():
        print(row[0])


def print_report(report: object) -> None:
    print(json.dumps(report, default=asdict))
