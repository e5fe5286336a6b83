"""Read-only commands for reports, queries and warehouse validation."""

from __future__ import annotations

import inspect
from argparse import Namespace
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from hoopmart.analytics import careers, matchups, overviews
from hoopmart.cli import options
from hoopmart.cli.options import Command, at_least, print_or_save, boolean_flag
from hoopmart.plans.bucketing import BUCKETED, BucketedStar
from hoopmart.plans.changes import changes_between
from hoopmart.plans.verify import verify_warehouse
from hoopmart.quality import keys
from hoopmart.queries import (
    analytics,
    downloads,
    events,
    ingest,
    live,
    loads,
    quality,
    reports,
    summaries,
)
from hoopmart.reports import alumni, playoffs, seasons, teams
from hoopmart.warehouse import ALL_LAYOUTS, LAYOUTS, STAR, Warehouse


@dataclass(frozen=True)
class Report:
    """A report function, the sort order of its printed output, and whether it requires the conferences table."""

    compute: Callable[..., DataFrame]
    order: str
    needs_conferences: bool = False


_SEASON_DESC = "season_label DESC"
_LAYOUT_TABLES_BY_NAME = {
    table.name: (name, table)
    for name, layout in LAYOUTS.items()
    for table in layout.TABLES
}

REPORTS = {
    "teams": Report(teams.teams_overview, "name, source_team_id"),
    "other-teams": Report(teams.other_teams, "name, source_team_id"),
    "team": Report(teams.team_detail, "full_name, source_team_id"),
    "team-seasons": Report(
        teams.team_season_rosters, f"source_team_id, {_SEASON_DESC}"
    ),
    "seasons": Report(seasons.seasons_overview, _SEASON_DESC),
    "season": Report(seasons.season_detail, _SEASON_DESC, needs_conferences=True),
    "standings": Report(seasons.season_standings, f"{_SEASON_DESC}, standing"),
    "conference-standings": Report(
        seasons.conference_standings,
        f"{_SEASON_DESC}, conference, conference_rank",
        needs_conferences=True,
    ),
    "leaders": Report(seasons.season_leaders, f"{_SEASON_DESC}, category, leader_rank"),
    "missing-seasons": Report(
        seasons.missing_season_games, "game_date DESC, source_game_id DESC"
    ),
    "playoff-series": Report(
        playoffs.playoff_series,
        f"{_SEASON_DESC}, parsed_round, latest_game_date, series_key",
    ),
    "playoff-winners": Report(playoffs.playoff_winner, _SEASON_DESC),
    "playoff-bracket": Report(
        playoffs.playoff_bracket,
        f"{_SEASON_DESC}, side, column_num, slot",
        needs_conferences=True,
    ),
    "alumni-scorers": Report(alumni.team_top_scorers, "source_team_id, scorer_rank"),
    "head-to-head": Report(
        matchups.head_to_head,
        f"{_SEASON_DESC}, game_type, source_team_id, opponent_team_id",
    ),
    "ratings": Report(
        matchups.strength_ratings, f"{_SEASON_DESC}, rating DESC, source_team_id"
    ),
    "form": Report(careers.rolling_form, "source_person_id, game_number"),
    "stints": Report(careers.team_stints, "source_person_id, stint_num"),
    "calendar": Report(
        overviews.calendar_position_rollup, "year_num, quarter_num, position_group"
    ),
    "orphans": Report(keys.orphans, "check_name, missing_value"),
}


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    return {
        name: function
        for module in (
            ingest,
            loads,
            summaries,
            downloads,
            events,
            live,
            reports,
            quality,
            analytics,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if list(inspect.signature(function).parameters) == ["spark", "data_dir"]
    }


def report(spark: SparkSession, args: Namespace) -> None:
    """Run a report on one layout of a warehouse."""
    if args.team is not None and args.name != "team":
        raise options.UsageError("--team goes with the report 'team'")
    warehouse = Warehouse(spark, args.warehouse)
    if args.layout == BUCKETED and not BucketedStar(warehouse).exists():
        raise options.UsageError(
            "this warehouse has no bucketed copy; run 'bucket' first"
        )
    star = (
        BucketedStar(warehouse).view()
        if args.layout == BUCKETED
        else warehouse.view(args.layout)
    )
    star = (
        star.of_latest_season() if args.latest_season else star.of_season(args.season)
    )
    report_spec = REPORTS[args.name]
    if report_spec.needs_conferences:
        df = report_spec.compute(star, options.conferences(spark, args))
    else:
        df = (
            report_spec.compute(star)
            if args.team is None
            else teams.team_detail(star, args.team)
        )
    print_or_save(
        (
            df
            if args.save
            else spark.sql(
                f"SELECT * FROM {{rows}} ORDER BY {report_spec.order}", rows=df
            )
        ),
        args.save,
    )


def changes(spark: SparkSession, args: Namespace) -> None:
    """List a table's changed rows since a given version of its layout, tagged with the current version."""
    layout, table = _LAYOUT_TABLES_BY_NAME[args.table]
    store = Warehouse(spark, args.warehouse).store(layout)
    current_snapshot = store.snapshot()
    changed_rows = changes_between(store.snapshot(args.since), current_snapshot, table)
    print_or_save(
        changed_rows.selectExpr("*", f"{current_snapshot.version.number} AS version"),
        args.save,
    )


def verify(spark: SparkSession, args: Namespace) -> int:
    """Validate a warehouse's keys, foreign keys, edges and seeds; exit with 1 if any check fails."""
    violations = verify_warehouse(Warehouse(spark, args.warehouse))
    print_or_save(violations)
    return 0 if violations.isEmpty() else 1


def query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query on a dataset without modifying it."""
    print_or_save(discover_queries()[args.name](spark, args.dataset), args.save)


COMMANDS = (
    Command(
        report,
        {
            "name": {"choices": list(REPORTS)},
            **options.WAREHOUSE,
            "--layout": {"choices": [*ALL_LAYOUTS, BUCKETED], "default": STAR},
            "--team": {"type": int, "help": "only the team with this id"},
            **options.SEASON,
            "--latest-season": boolean_flag("only the latest season that is stored"),
            **options.CONFERENCES,
            **options.RESULT,
        },
    ),
    Command(
        changes,
        {
            "table": {"choices": list(_LAYOUT_TABLES_BY_NAME)},
            **options.WAREHOUSE,
            "--since": {
                "type": at_least(0),
                "default": 0,
                "help": "the version that was last taken",
            },
            **options.RESULT,
        },
    ),
    Command(verify, options.WAREHOUSE),
    Command(
        query,
        {
            "name": {
                "choices": sorted(discover_queries()),
                "metavar": "name",
                "help": "one of: %(choices)s",
            },
            "--dataset": {"required": True, "help": "folder of Parquet tables"},
            **options.RESULT,
        },
    ),
)
