"""Test the query plan properties that the jobs need in order to scale."""

import re

import pytest

from hoopmart.ingest.listings import listing_rows
from hoopmart.operators.frames import aggregate, join_skewed
from hoopmart.queries import reports, summaries
from hoopmart.reports import seasons
from hoopmart.sources.dataset import Dataset
from hoopmart.streaming.events import flat_events


@pytest.fixture
def data(spark, data_root):
    return Dataset(spark, str(data_root / "sf0.001"))


@pytest.fixture
def final_plan(capsys):
    """Return a function that executes a DataFrame and returns its final adaptive (AQE) plan."""

    def get_final_plan(df):
        df.collect()
        df.explain()
        return capsys.readouterr().out.rsplit("== Initial Plan ==", 1)[0]

    return get_final_plan


@pytest.mark.parametrize(
    "query",
    [
        summaries.player_season_totals,
        reports.conference_standings,
        reports.playoff_bracket,
        reports.graph_player_season_totals,
        reports.graph_team_top_scorers,
    ],
)
def test_reports_scan_facts_once_and_use_equi_joins(data, final_plan, query):
    plan = final_plan(query(data.spark, data.folder))
    assert len(re.findall(r"FileScan parquet \[[^]]*\bpoints#", plan)) == 1
    assert not re.search("Cartesian|NestedLoop|Python", plan)


def test_filters_and_projections_are_pushed_down(data, capsys):
    seasons.season_standings(data.star().of_season("2024-25")).explain("formatted")
    plan = capsys.readouterr().out
    assert "EqualTo(season_label,2024-25)" in plan
    assert (
        "ReadSchema: struct<source_game_id:string,source_team_id:bigint,points:int>"
        in plan
    )


def test_playoff_reports_filter_facts_before_aggregating(data, final_plan):
    plan = final_plan(reports.playoff_series(data.spark, data.folder))
    fact_scan_index = re.search(r"FileScan parquet \[[^]]*\bpoints#", plan).start()
    assert plan.index("partial_sum(points") < plan.index("LeftSemi") < fact_scan_index


def test_season_leaders_applies_window_group_limit_before_shuffle(data, final_plan):
    assert re.search(
        "WindowGroupLimit.*Partial", final_plan(seasons.season_leaders(data.star()))
    )


def test_filters_do_not_duplicate_json_parsing(data, final_plan):
    assert (
        final_plan(
            flat_events(data.messages()).filter("points > 3 AND assists > 1")
        ).count("from_json(")
        == 1
    )


def test_season_filter_is_applied_before_parsing_listings(data, final_plan):
    plan = final_plan(
        listing_rows(data.season_files()).filter("season_label = '2024-25'")
    )
    assert plan.index("= 2024-25") > plan.rindex("from_json(")


def test_skewed_partition_is_split_when_joined_to_its_own_aggregate(spark, final_plan):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    skewed_df = session.range(50_000, numPartitions=8).selectExpr(
        "id", "IF(id % 20 = 0, id, 1) AS key"
    )
    assert "skew=true" in final_plan(
        join_skewed(skewed_df, aggregate(skewed_df, ["key"], "count(*) AS size"), "key")
    )
