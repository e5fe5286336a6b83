"""Compare each query that can be expressed in SQL with its reference SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from hoopmart.cli.reading import discover_queries
from tests.comparison import run_reference_sql

QUERIES = discover_queries()


@pytest.fixture(scope="module")
def result_of(request, spark, data_dir):
    """Yield a result lookup by query name. Selected queries run concurrently, as one alone leaves most cores idle."""
    names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    futures = {
        name: pool.submit(lambda query: query(spark, data_dir).toArrow(), QUERIES[name])
        for name in names
    }
    yield lambda name: futures[name].result()
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    ("name", "stated_as"),
    [
        ("approx_season_distincts", "exact_season_distincts"),
        ("live_approx_team_reach", "exact_team_reach"),
    ],
)
def test_approx_distinct_counts_are_within_five_percent(
    result_of, data_dir, name, stated_as
):
    estimates = result_of(name).to_pandas()
    exact = run_reference_sql(stated_as, data_dir).to_pandas()
    merged = estimates.merge(exact)
    assert len(merged) == len(estimates) == len(exact) > 0
    for column in ("games", "players"):
        assert (
            (merged[f"approx_{column}"] - merged[column]).abs()
            <= (0.05 * merged[column]).clip(lower=2)
        ).all()
