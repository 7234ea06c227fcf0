"""Tests that every deterministic plan matches its DuckDB SQL reference implementation."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from gaugecast.cli import get_available_plans
from gaugecast.plans import sql
from tests.helpers import (
    LARGE_DATA_SETTINGS,
    assert_same_rows,
    run_sql,
    session_settings,
)


@pytest.fixture(scope="module", params=["sample", "awkward"])
def outcomes(request, spark, sample_tables, awkward_dir):
    """Map each plan name to a future holding its Spark and DuckDB results, or its exception.

    Plans run concurrently because such small jobs spend most of their time waiting.
    """
    if request.param == "sample":
        data_dir, settings = sample_tables / "sf0.01", {}
    else:
        data_dir = awkward_dir
        settings = {
            **LARGE_DATA_SETTINGS,
            "spark.sql.session.timeZone": "America/Los_Angeles",
        }

    def run_plan_and_sql(name):
        actual = get_available_plans()[name](spark, data_dir).toArrow()
        return actual, run_sql(data_dir, sql.load_statement(name))

    with session_settings(spark, settings), ThreadPoolExecutor(4) as pool:
        return {name: pool.submit(run_plan_and_sql, name) for name in sql.names()}


@pytest.mark.parametrize("name", sql.names())
def test_plan_matches_sql(outcomes, name):
    actual, expected = outcomes[name].result()
    assert expected.num_rows > 0
    assert_same_rows(actual, expected)
