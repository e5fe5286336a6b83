"""Track bulk download progress: which listed games are downloaded, failed or pending."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame

from hoopmart.functions.league import SEASON_TYPES
from hoopmart.functions.text import literal, is_in, trim_whitespace
from hoopmart.ingest.box_scores import parse_lines
from hoopmart.ingest.listings import SLICE_KEY, get_expected_games
from hoopmart.operators.frames import (
    aggregate,
    left_join_all,
    run_concurrently,
    with_global_aggregate,
)
from hoopmart.operators.ordered import number_rows
from hoopmart.storage.staging import Staging, stage
from hoopmart.storage.store import TableStore
from hoopmart.tables import Table

# Exit codes for the scheduler: all slices complete, no slices found, or at least one slice incomplete.
COMPLETE, NO_SLICES, INCOMPLETE = 0, 1, 2

MANIFEST = Table(
    "manifest",
    {
        **dict.fromkeys(("folder", *SLICE_KEY), "string"),
        **dict.fromkeys(("expected_game_count", "completed_game_count"), "bigint"),
        **dict.fromkeys(
            ("expected_game_ids", "completed_game_ids", "failed_game_ids"),
            "array<string>",
        ),
    },
    format="json",
)
FAILED_IDS = Table("failed_game_ids", {"game_id": "string"}, format="text")


class NoListedGamesError(RuntimeError):
    """Raised when the manifest cannot be built because the listings contain no games."""


def downloaded_games(lines: DataFrame) -> DataFrame:
    """Return the distinct games that have a complete JSON line. Each line is attributed to its first game id."""
    game_ids = parse_lines(lines).selectExpr(
        "get(map_values(game.gameId), 0) AS game_id", "true AS is_downloaded"
    )
    return game_ids.filter("game_id IS NOT NULL").distinct()


def failed_games(failed_lines: DataFrame) -> DataFrame:
    """Return the distinct games with at least one failed download attempt."""
    return failed_lines.selectExpr(
        f"{trim_whitespace('body')} AS game_id", "true AS has_failed"
    ).distinct()


def manifest_rows(
    expected_df: DataFrame, downloaded_df: DataFrame, failed_df: DataFrame
) -> DataFrame:
    """Collect expected, completed and failed ids per folder and slice. Each row's arrays come from one listing file."""
    return aggregate(
        left_join_all(expected_df, ["game_id"], downloaded_df, failed_df),
        ["folder", *SLICE_KEY],
        "count(*) AS expected_game_count",
        "count(is_downloaded) AS completed_game_count",
        "sort_array(collect_list(game_id)) AS expected_game_ids",
        "sort_array(collect_list(IF(is_downloaded, game_id, NULL))) AS completed_game_ids",
        "sort_array(collect_list(IF(has_failed, game_id, NULL))) AS failed_game_ids",
    )


def rebuild_manifest(
    season_files: DataFrame,
    lines: DataFrame,
    failed_lines: DataFrame,
    store: TableStore,
) -> DataFrame:
    """Rebuild and overwrite the manifest from the listings, downloaded lines and failed ids."""
    manifest = manifest_rows(
        get_expected_games(season_files),
        downloaded_games(lines),
        failed_games(failed_lines),
    )
    with Staging(store.spark) as staging:
        manifest, counts = staging.stage_measured(manifest, slices="count(*)")
        if not counts["slices"]:
            raise NoListedGamesError(
                "no listing names a game; the manifest was left as it is"
            )
        return store.replace(MANIFEST, manifest)


def download_status(
    season_files: DataFrame,
    lines: DataFrame,
    season_label: str | None = None,
    season_types: Sequence[str] = SEASON_TYPES,
) -> DataFrame:
    """Return the download status of each slice, with the overall ``exit_code`` repeated on every row."""
    expected_df = _distinct_expected_games(season_files).filter(
        is_in("season_type", season_types)
    )
    if season_label is not None:
        expected_df = expected_df.filter(f"season_label = {literal(season_label)}")
    slices = aggregate(
        expected_df.join(downloaded_games(lines), "game_id", "left"),
        SLICE_KEY,
        "count(*) AS expected_games",
        "count(is_downloaded) AS completed_games",
        "IF(count(*) = count(is_downloaded), 'complete', 'incomplete') AS status",
    )
    return with_global_aggregate(
        stage(slices),
        "exit_code",
        f"IF(bool_and(status = 'complete'), {COMPLETE}, {INCOMPLETE})",
    )


def exit_code(status_df: DataFrame) -> int:
    first_row = status_df.first()
    return first_row.exit_code if first_row else NO_SLICES


def download_plan(
    season_files: DataFrame,
    lines: DataFrame,
    failed_lines: DataFrame,
    store: TableStore,
) -> DataFrame:
    """Return the pending games, numbered within each slice, and write the failed ids deduplicated and sorted."""
    failed_df = failed_games(failed_lines)
    games = left_join_all(
        _distinct_expected_games(season_files),
        ["game_id"],
        downloaded_games(lines),
        failed_df,
    )
    write_failed = partial(
        store.replace, FAILED_IDS, failed_df.filter("game_id <> ''").orderBy("game_id")
    )
    pending_df, _ = run_concurrently(
        store.spark,
        [partial(stage, games.filter("is_downloaded IS NULL")), write_failed],
    )
    return number_rows(pending_df, "fetch_order", ["game_id"], SLICE_KEY).selectExpr(
        *SLICE_KEY, "game_id", "fetch_order", "has_failed IS NOT NULL AS failed_before"
    )


def _distinct_expected_games(season_files: DataFrame) -> DataFrame:
    return get_expected_games(season_files).selectExpr(*SLICE_KEY, "game_id").distinct()
