"""Tests that compare each query with its reference SQL, if it has one, run in DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.comparison import assert_matches_sql
from tests.conftest import LARGE_DATA_CONFIG
from tillhouse.catalog import QUERIES
from tillhouse.expected import load_expected_sql, has_expected_sql

QUERIES_WITH_EXPECTED_SQL = [name for name in QUERIES if has_expected_sql(name)]


@pytest.fixture(scope="module")
def comparisons(request, spark, sample_folder, awkward_folder, empty_folder):
    """Run the selected comparisons concurrently, since each one leaves most cores idle."""
    stress_session = spark.newSession()
    # DST transitions in this time zone skip midnights that appear in the synthetic sales data.
    for name, value in (
        LARGE_DATA_CONFIG | {"spark.sql.session.timeZone": "America/Havana"}
    ).items():
        stress_session.conf.set(name, value)
    scenarios = {
        "sample": (spark, sample_folder),
        "awkward": (stress_session, awkward_folder),
        "empty": (spark, empty_folder),
    }

    def compare(tables: str, name: str) -> None:
        session, folder = scenarios[tables]
        assert_matches_sql(
            QUERIES[name](session, folder), load_expected_sql(name), folder
        )

    selected_tests = [
        item for item in request.session.items if "comparisons" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        item.name: pool.submit(compare, **item.callspec.params)
        for item in selected_tests
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES_WITH_EXPECTED_SQL)
@pytest.mark.parametrize("tables", ["sample", "awkward", "empty"])
def test_query_matches_expected_sql(comparisons, request, tables, name):
    comparisons[request.node.name].result()


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name not in QUERIES_WITH_EXPECTED_SQL]
)
def test_query_without_expected_sql_returns_no_rows_for_empty_input(
    spark, empty_folder, name
):
    assert QUERIES[name](spark, empty_folder).collect() == []
