"""Discover listed games that have not been loaded into the warehouse."""

from __future__ import annotations

import re
from dataclasses import dataclass
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame

from hoopmart.functions.dates import parse_date_prefix, season_start_year
from hoopmart.functions.league import SEASON_TYPES
from hoopmart.functions.text import literal, is_in
from hoopmart.ingest.listings import LISTING_ORDER, SLICE_KEY, listing_rows
from hoopmart.layouts.view import StarView
from hoopmart.operators.frames import aggregate, join_skewed
from hoopmart.operators.ordered import number_rows
from hoopmart.operators.ranking import last_per_key
from hoopmart.operators.reduction import bloom_semi_join
from hoopmart.record import GAME_ID
from hoopmart.storage.staging import Staging, stage

BY_DATE, BY_ID, BY_KIND, CATCH_UP = MODES = ("date", "id", "kind", "catch-up")
PREVIEW_GAMES = 20


@dataclass(frozen=True)
class Watermark:
    """The warehouse's high watermark: the maximum stored game date and game id."""

    game_date: date | None
    game_id: str | None

    @classmethod
    def of(cls, games: DataFrame) -> Watermark:
        return cls(*games.selectExpr("max(game_date)", f"max({GAME_ID})").first())


@dataclass(frozen=True)
class ScanConfig:
    """The incremental mode and season range of a discovery scan.

    In ``date`` mode, a game is new if it is dated after the watermark and not stored. In ``id`` mode, it is new if its
    id sorts after the maximum stored id, so a stored playoff id excludes all regular-season ids.
    ``kind`` mode avoids this by comparing each id only with stored ids that share its three-character prefix.
    ``catch-up`` mode ignores watermarks and selects every game that is not stored. The last two modes scan all seasons.

    Years are season start years; None leaves that end of the range unbounded.
    """

    mode: str = BY_DATE
    start_year: int | None = None
    end_year: int | None = None
    lookback_years: int = 1
    season_types: tuple[str, ...] = SEASON_TYPES
    max_new_games: int | None = None

    def __post_init__(self) -> None:
        if self.mode not in MODES:
            raise ValueError(
                f"unknown mode {self.mode!r}; choose one of {', '.join(MODES)}"
            )
        if self.max_new_games is not None and self.max_new_games < 0:
            raise ValueError("the cap on new games must not be negative")

    def first_year(self, watermark: Watermark) -> int | None:
        """Derive the first season to scan from the watermark, clamped to the range. None means no lower bound."""
        year = self.start_year
        if self.mode == BY_DATE and watermark.game_date:
            year = watermark.game_date.year + 1 - max(self.lookback_years, 1)
        elif self.mode == BY_ID and (
            year_match := re.match("...([0-9]{2})", watermark.game_id or "", re.DOTALL)
        ):
            year = 2000 + int(year_match[1])
        if self.start_year is not None:
            year = max(year, self.start_year)
        return (
            year if year is None or self.end_year is None else min(year, self.end_year)
        )


def dated_games(listings: DataFrame) -> DataFrame:
    """Return one row per game, with the date and slice from its last listing row that has a valid date."""
    dated_rows = listings.selectExpr(
        f"game_id AS {GAME_ID}",
        f"{parse_date_prefix('game_date')} AS game_date",
        *SLICE_KEY,
        *LISTING_ORDER,
    ).dropna(subset=[GAME_ID, "game_date"])
    return last_per_key(dated_rows, [GAME_ID], LISTING_ORDER, ["game_date", *SLICE_KEY])


def with_stored_flag(
    listed_games: DataFrame, view: StarView, staging: Staging
) -> DataFrame:
    """Add ``is_stored`` to the listed games. The cost scales with their number, not with the warehouse size.

    Reads only the partitions of the listed games and applies a Bloom filter to the stored games before the join.
    """
    listed_games = staging.stage(listed_games)
    stored_games = view.near(listed_games).games.selectExpr(
        GAME_ID, "true AS is_stored"
    )
    return listed_games.join(
        bloom_semi_join(stored_games, listed_games, GAME_ID), GAME_ID, "left"
    ).fillna(False, ["is_stored"])


def late_games(season_files: DataFrame, view: StarView) -> DataFrame:
    """Return late-arriving games that a date scan misses: dated on or before the watermark but not stored."""
    return (
        with_stored_flag(
            dated_games(listing_rows(season_files)),
            view,
            Staging(season_files.sparkSession),
        )
        .withColumn("watermark", view.games.selectExpr("max(game_date)").scalar())
        .filter("NOT is_stored AND game_date <= watermark")
        .selectExpr(
            GAME_ID,
            "game_date",
            *SLICE_KEY,
            "datediff(watermark, game_date) AS days_behind",
        )
    )


class Discovery:
    """A single scan comparing the listings with the stored games. Files outside the scanned seasons are not parsed."""

    def __init__(self, season_files: DataFrame, view: StarView, scan: ScanConfig):
        self.scan = scan
        self.watermark = Watermark.of(view.games)
        self.first_year = scan.first_year(self.watermark)
        self._season_files = season_files
        self._stored = view
        self._order = (
            ["game_date", GAME_ID] if scan.mode in (BY_DATE, CATCH_UP) else [GAME_ID]
        )

    @cached_property
    def listings(self) -> DataFrame:
        """The listing rows filtered to the scanned seasons and season types."""
        df = listing_rows(self._season_files).filter(
            is_in("season_type", self.scan.season_types)
        )
        for comparison, year in ((">=", self.first_year), ("<=", self.scan.end_year)):
            if year is not None:
                df = df.filter(
                    f"{season_start_year('season_label')} {comparison} {year}"
                )
        return df

    @cached_property
    def scan_start_year(self) -> int | None:
        """The first season to scan, or the earliest listed season if there is no lower bound."""
        if self.first_year is not None:
            return self.first_year
        return self.listings.selectExpr(
            f"min({season_start_year('season_label')})"
        ).first()[0]

    @cached_property
    def candidates(self) -> DataFrame:
        """All dated games in the scanned seasons, with ``is_stored`` and ``is_new`` flags.

        ``is_loaded`` marks games that the scan mode skips because they are already stored.
        """
        with Staging(self._season_files.sparkSession) as staging:
            games = with_stored_flag(
                dated_games(self.listings).selectExpr(GAME_ID, "game_date"),
                self._stored,
                staging,
            )
            if self.scan.mode == BY_KIND:
                kind_expr = f"left({GAME_ID}, 3) AS kind"
                latest_ids = aggregate(
                    self._stored.games, [kind_expr], f"max({GAME_ID}) AS latest_id"
                )
                games = join_skewed(
                    games.selectExpr("*", kind_expr), latest_ids, "kind", "left"
                )
            is_after_watermark = {
                BY_DATE: f"game_date > {literal(self.watermark.game_date)}",
                BY_ID: f"{GAME_ID} > {literal(self.watermark.game_id)}",
                BY_KIND: f"{GAME_ID} > latest_id",
                CATCH_UP: "true",
            }[self.scan.mode]
            is_loaded = (
                "is_stored" if self.scan.mode in (BY_DATE, CATCH_UP) else "false"
            )
            is_new = (
                f"NOT {is_loaded} AND coalesce({is_after_watermark}, true) AS is_new"
            )
            return stage(
                games.selectExpr(
                    GAME_ID,
                    "game_date",
                    "is_stored",
                    f"{is_loaded} AS is_loaded",
                    is_new,
                )
            )

    def new_games(self) -> DataFrame:
        """Return the games to fetch, numbered by ``fetch_order``."""
        games = self._in_fetch_order()
        limit = self.scan.max_new_games
        return games if limit is None else games.filter(f"fetch_order <= {limit}")

    def counts(self, max_fetched_date: date | None) -> dict[str, int]:
        """Count the games that were discovered, were already loaded, or fall behind the date watermark.

        ``late_games`` were behind the watermark before this run. ``stranded_games`` are new games excluded by
        ``max_new_games`` but dated on or before ``max_fetched_date``, the new watermark. Both require a catch-up scan.
        """
        counts = self.candidates.selectExpr(
            "count(*) AS discovered_games",
            "count_if(is_loaded) AS already_loaded_candidates",
            f"count_if(NOT is_stored AND game_date <= {literal(self.watermark.game_date)}) AS late_games",
        )
        stranded_count = 0
        if self.scan.max_new_games is not None:
            excluded_games = self._in_fetch_order().filter(
                f"fetch_order > {self.scan.max_new_games}"
            )
            stranded_count = excluded_games.filter(
                f"game_date <= {literal(max_fetched_date)}"
            ).count()
        return {**counts.first().asDict(), "stranded_games": stranded_count}

    def preview(self) -> DataFrame:
        """Return a single-row dry-run summary."""
        limit = self.scan.max_new_games
        preview_size = PREVIEW_GAMES if limit is None else min(limit, PREVIEW_GAMES)
        preview_games = (
            self.candidates.filter("is_new").orderBy(*self._order).limit(preview_size)
        )
        preview_ids = preview_games.selectExpr(
            f"sort_array(collect_list(struct({', '.join(self._order)}))).{GAME_ID}"
        )
        return self.candidates.selectExpr(
            f"{literal(self.scan.mode)} AS incremental_mode",
            f"string({literal(self.watermark.game_id)}) AS latest_game_id",
            f"date({literal(self.watermark.game_date)}) AS watermark_date",
            f"int({literal(self.scan_start_year)}) AS scan_start_year",
            "count(*) AS discovered_games",
            "count_if(is_loaded) AS already_loaded_candidates",
            f"least(count_if(is_new), {literal(limit)}) AS new_games",
        ).withColumn("new_game_ids_preview", preview_ids.scalar())

    def _in_fetch_order(self) -> DataFrame:
        return number_rows(
            self.candidates.filter("is_new").selectExpr(GAME_ID, "game_date"),
            "fetch_order",
            self._order,
        )
