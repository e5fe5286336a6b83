"""A layout-independent star schema view of the warehouse, used by reports."""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hoopmart.functions.text import is_not_blank, literal
from hoopmart.record import GAME_ID, TEAM_ID
from hoopmart.tables import DIM_GAME, DIM_PLAYER, DIM_TEAM, FACTS, Table


class StarView:
    """Facts at (game, team, person) grain, plus the game, team and player dimensions, each unique by id.

    A fact's game, team or player may be missing from its dimension. Layouts partitioned by game also supply
    ``prune``, which returns a view that reads only the partitions containing the given games.
    """

    def __init__(
        self,
        read: Callable[[Table], DataFrame],
        prune: Callable[[DataFrame], StarView] | None = None,
        side_seasons: DataFrame | None = None,
    ):
        self._read = read
        self._near = prune
        self._side_seasons = side_seasons

    @cached_property
    def facts(self) -> DataFrame:
        return self._read(FACTS)

    @cached_property
    def games(self) -> DataFrame:
        return self._read(DIM_GAME)

    @cached_property
    def teams(self) -> DataFrame:
        return self._read(DIM_TEAM)

    @cached_property
    def players(self) -> DataFrame:
        return self._read(DIM_PLAYER)

    def facts_with_season(self) -> DataFrame:
        """Join ``season_label`` to the facts: by game and team if the layout stores it at that grain, else by game."""
        if self._side_seasons is None:
            return self.facts.join(
                self.games.selectExpr(GAME_ID, "season_label"), GAME_ID
            )
        return self.facts.join(self._side_seasons, [GAME_ID, TEAM_ID])

    def near(self, games: DataFrame) -> StarView:
        """Return a view with at least these games and their facts, pruning what it can without a shuffle."""
        return self._near(games) if self._near else self

    def of_season(self, season_label: str | None) -> StarView:
        """Filter games and facts to one season. Return the view unchanged if ``season_label`` is None."""
        return (
            self
            if season_label is None
            else self.of_games_where(f"season_label = {literal(season_label)}")
        )

    def of_latest_season(self) -> StarView:
        """Filter games and facts to the latest season, which is resolved at query time."""
        latest_season = self.games.filter(is_not_blank("season_label")).selectExpr(
            "max(season_label)"
        )
        return self.of_games_where(F.col("season_label") == latest_season.scalar())

    def of_games_where(self, condition: str | Column) -> StarView:
        """Filter the view to the games matching ``condition`` and their facts."""
        games = self.games.filter(condition)
        return self._with(
            {DIM_GAME: games, FACTS: _filter_by_games(self.near(games).facts, games)}
        )

    def of_games(self, games: DataFrame) -> StarView:
        """Filter the view to the given games and their facts."""
        pruned = self.near(games)
        return self._with(
            {
                DIM_GAME: _filter_by_games(pruned.games, games),
                FACTS: _filter_by_games(pruned.facts, games),
            }
        )

    def of_team(self, team_id: int | None) -> StarView:
        """Filter teams and facts to one team. Return the view unchanged if ``team_id`` is None."""
        if team_id is None:
            return self
        team_filter = f"{TEAM_ID} = {literal(team_id)}"
        return self._with(
            {
                FACTS: self.facts.filter(team_filter),
                DIM_TEAM: self.teams.filter(team_filter),
            }
        )

    def _with(self, overrides: dict[Table, DataFrame]) -> StarView:
        def read(table: Table) -> DataFrame:
            return overrides[table] if table in overrides else self._read(table)

        return StarView(read, side_seasons=self._side_seasons)


def _filter_by_games(df: DataFrame, games: DataFrame) -> DataFrame:
    return df.join(games.selectExpr(GAME_ID), GAME_ID, "left_semi")
