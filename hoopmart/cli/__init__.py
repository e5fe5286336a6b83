"""Command-line interface: ``python -m hoopmart <command> --help``."""

from __future__ import annotations

import argparse
import logging
import tempfile
from collections.abc import Sequence

from pyspark.sql import SparkSession

from hoopmart.cli import batch, reading, streams
from hoopmart.cli.options import UsageError
from hoopmart.session import build_session
from hoopmart.storage.staging import released_afterwards, use_local_folder


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="hoopmart", description="A basketball box-score warehouse on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command in (*batch.COMMANDS, *streams.COMMANDS, *reading.COMMANDS):
        subparser = subparsers.add_parser(
            command.name, help=command.run.__doc__, description=command.run.__doc__
        )
        for flag, kwargs in command.options.items():
            subparser.add_argument(flag, **kwargs)
        subparser.set_defaults(run=command.run)
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit code."""
    parser = build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("hoopmart").setLevel(logging.INFO)
    use_local_folder(tempfile.gettempdir())
    try:
        with released_afterwards():
            return args.run(spark or build_session(), args) or 0
    except UsageError as error:
        parser.error(str(error))
