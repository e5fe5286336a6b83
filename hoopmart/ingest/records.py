"""Build complete records by enriching cleaned box-score rows with game fields and a fingerprint."""

from __future__ import annotations

import sys
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame

from hoopmart.functions import league
from hoopmart.functions.dates import parse_strict_date
from hoopmart.functions.json_text import to_ascii_json
from hoopmart.functions.text import first_matching_label, literal, normalize_whitespace
from hoopmart.ingest import box_scores
from hoopmart.ingest.box_scores import ROW_ORDER
from hoopmart.ingest.listings import LISTING_ORDER, SLICE_KEY, listing_rows
from hoopmart.operators.frames import aggregate, join_skewed
from hoopmart.operators.merge import source_order
from hoopmart.operators.ordered import OrderedGroups
from hoopmart.operators.ranking import last_per_key, row_number
from hoopmart.record import GAME_ID, STAT_LINE_KEY, TEAM_ID
from hoopmart.storage.paths import PARQUET_CODEC
from hoopmart.storage.staging import Staging
from hoopmart.storage.store import TableStore

# Fields used for stat line change detection. They are sorted by name before hashing.
FINGERPRINT_FIELDS = (
    *STAT_LINE_KEY,
    "points",
    "assists",
    "rebounds_total",
    "minutes_played_seconds",
    "player_status_comment",
)
_FINGERPRINT_STRUCT = f"struct({', '.join(sorted(FINGERPRINT_FIELDS))})"
ROW_HASH = f"sha2({to_ascii_json(_FINGERPRINT_STRUCT)}, 256) AS source_row_hash"


@dataclass(frozen=True)
class RawInput:
    """Box-score lines and the season listing files that describe their games."""

    lines: DataFrame
    season_files: DataFrame
    strict: bool = False

    def checked(self) -> DataFrame:
        """Return both valid and rejected records, as flagged by ``box_scores.validate_lines``."""
        return complete(
            box_scores.validate_lines(self.lines, self.strict),
            listing_rows(self.season_files),
        )

    def records(self) -> DataFrame:
        """Return the valid records, including duplicates."""
        return box_scores.get_valid_records(self.checked())

    @contextmanager
    def parsed(self) -> Iterator[ParsedInput]:
        """Parse and stage the input once, for jobs that read the records multiple times."""
        with Staging(self.lines.sparkSession, compression=PARQUET_CODEC) as staging:
            yield ParsedInput.of(self.checked(), staging)


@dataclass(frozen=True)
class ParsedInput:
    """The staged valid and rejected records of a ``RawInput``, with a fingerprint that identifies the input."""

    checked: DataFrame
    record_count: int
    reject_count: int
    fingerprint: str

    @classmethod
    def of(cls, checked: DataFrame, staging: Staging | None = None) -> ParsedInput:
        staging = staging or Staging(checked.sparkSession, compression=PARQUET_CODEC)
        digest = f"hex(coalesce(bit_xor(xxhash64({', '.join(ROW_ORDER + FINGERPRINT_FIELDS)})), 0))"
        staged_df, metrics = staging.stage_measured(
            checked, total="count(*)", rejected="count(reason)", digest=digest
        )
        return cls(
            staged_df,
            metrics["total"] - metrics["rejected"],
            metrics["rejected"],
            metrics["digest"],
        )

    @property
    def records(self) -> DataFrame:
        return box_scores.get_valid_records(self.checked)

    def quarantine(self, store: TableStore) -> None:
        """Upsert rejected records, with their reason and raw content, into quarantine. Reruns add no duplicates."""
        if self.reject_count:
            with store.change() as change:
                change.upsert(
                    box_scores.QUARANTINE, box_scores.get_rejected_records(self.checked)
                )


def complete(rows: DataFrame, listings: DataFrame) -> DataFrame:
    """Enrich cleaned rows with game fields, the row hash and the ``source_order`` used to resolve duplicate keys."""
    return with_game_fields(rows, listings).selectExpr(
        "*", ROW_HASH, source_order(*ROW_ORDER)
    )


def with_game_fields(rows: DataFrame, listings: DataFrame) -> DataFrame:
    """Add the five game fields from the first listing row matching the game and team (flagged by ``metadata_exact``).

    An unmatched team falls back to the game's first listing row, which may be its opponent's. Listings are first
    deduplicated by game and team, so each game's array stays small however often the game is listed, and the wide
    rows are joined only once.
    """
    listing_struct = (
        f"struct({', '.join(LISTING_ORDER + SLICE_KEY)}, game_date, team_id, matchup)"
    )
    game_teams_df = aggregate(
        listings, [f"game_id AS {GAME_ID}", "team_id"], f"min({listing_struct}) AS side"
    )
    games_df = aggregate(
        game_teams_df, [GAME_ID], "sort_array(collect_list(side)) AS sides"
    )
    team_listing = f"get(filter(sides, side -> side.team_id = {TEAM_ID}), 0)"
    # Spark estimates the parsed listings as far smaller than their files and would broadcast every listed game.
    # A shuffle hash join prevents that and also avoids sorting the wide rows.
    return (
        join_skewed(rows, games_df.hint("shuffle_hash"), GAME_ID, "left")
        .selectExpr("*", f"coalesce({team_listing}, get(sides, 0)) AS listed")
        .selectExpr(
            "*",
            f"{league.game_type('listed.season_type', GAME_ID)} AS game_type",
            "coalesce(listed.season_label, '') AS season_label",
            f"{parse_strict_date('listed.game_date')} AS game_date",
            f"coalesce({normalize_whitespace('listed.matchup')}, '') AS matchup_label",
            f"{league.home_or_away('listed.matchup')} AS home_away",
            f"coalesce(listed.team_id = {TEAM_ID}, false) AS metadata_exact",
        )
        .drop("sides", "listed")
    )


def numbered(
    records_df: DataFrame, offset: int = 0, limit: int | None = None
) -> DataFrame:
    """Return up to ``limit`` records after the first ``offset``, adding ``record_number`` and ``number_in_line``.

    Both are consecutive, 1-based and ordered by line and row key. A running total of per-line record counts avoids a
    global sort of the records, and lines outside the range are dropped before numbering.
    """
    if offset < 0 or (limit is not None and limit < 0):
        raise ValueError(
            f"start and limit must not be negative, but are {offset} and {limit}"
        )
    end = sys.maxsize if limit is None else offset + limit
    row_counts_df = aggregate(records_df, ["line_id"], "count(*) AS size")
    running_totals_df = (
        OrderedGroups.of(row_counts_df, [], ["line_id"])
        .running_totals(so_far="size")
        .rows
    )
    in_range_df = running_totals_df.filter(
        f"so_far > {offset} AND so_far - size < {end}"
    )
    if offset or limit is not None:
        # Filter on the range so it is pushed down to the scan; the join alone would not prune it.
        first_line, last_line = map(
            literal, in_range_df.selectExpr("min(line_id)", "max(line_id)").first()
        )
        records_df = records_df.filter(f"line_id BETWEEN {first_line} AND {last_line}")
    return (
        records_df.join(
            in_range_df.selectExpr("line_id", "so_far - size AS before_line"), "line_id"
        )
        .selectExpr("*", f"{row_number(['line_id'], ['row_key'])} AS number_in_line")
        .selectExpr("*", "before_line + number_in_line AS record_number")
        .filter(f"record_number > {offset} AND record_number <= {end}")
        .drop("before_line")
    )


def compare_fingerprints(rows: DataFrame, facts: DataFrame) -> DataFrame:
    """Classify incoming stat lines against the stored hashes as ``new``, ``changed``, ``unchanged`` or ``unknown``."""
    value_columns = [name for name in FINGERPRINT_FIELDS if name not in STAT_LINE_KEY]
    incoming_df = last_per_key(
        rows, STAT_LINE_KEY, ROW_ORDER, value_columns
    ).selectExpr(*STAT_LINE_KEY, ROW_HASH)
    stored_df = facts.selectExpr(
        *STAT_LINE_KEY, "source_row_hash AS stored_hash", "true AS is_stored"
    )
    status_conditions = {
        "new": "is_stored IS NULL",
        "unknown": "stored_hash IS NULL",
        "unchanged": "stored_hash = source_row_hash",
    }
    return incoming_df.join(stored_df, list(STAT_LINE_KEY), "left").selectExpr(
        *STAT_LINE_KEY,
        "source_row_hash",
        "stored_hash",
        f"{first_matching_label(status_conditions, default='changed')} AS status",
    )
