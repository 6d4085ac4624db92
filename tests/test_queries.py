"""Run every query on typical, edge-case and empty tables, checking its plans and comparing results to reference SQL."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from martwright.plans.hosts import duckdb_sql as hosts
from martwright.plans.ledger import duckdb_sql as ledger
from martwright.plans.profiles import duckdb_sql as profiles
from martwright.plans.reviews import duckdb_sql as reviews
from martwright.plans.star import duckdb_sql as star
from martwright.plans.warehouse import duckdb_sql as warehouse
from martwright.registry import QUERIES
from martwright.session import session_settings
from tests.support.compare import assert_matches_sql, collect_sorted_rows
from tests.support.plans import CHECK_PLANS_KEY, assert_scalable_plan, checking_plans
from tests.support.settings import STRESS_SETTINGS

SQL = {
    **{
        name: getattr(module, name.upper())
        for module in (hosts, ledger, profiles, reviews, star, warehouse)
        for name in QUERIES
        if hasattr(module, name.upper())
    },
    "stream_metric_daily_append": hosts.USAGE_READINGS,
    "stream_host_hourly_cpu": hosts.HOURLY_CPU,
    "stream_business_ratings": reviews.BUSINESS_RATINGS,
    "stream_business_history": reviews.BUSINESS_HISTORY_MERGE,
    "stream_customer_patches": ledger.LATEST_PATCHES,
    "stream_order_assembly": ledger.ASSEMBLED_ORDERS,
}

SETTINGS = {
    "small_dir": {},
    "awkward_dir": {**STRESS_SETTINGS, CHECK_PLANS_KEY: "true"},
    "empty_dir": {},
}


def check(spark, name, data_dir, settings):
    session = spark.newSession()
    with session_settings(session, settings):
        result_df = QUERIES[name](session, data_dir)
        assert_scalable_plan(result_df)
        if name in SQL:
            assert_matches_sql(result_df, data_dir, SQL[name])
        else:
            collect_sorted_rows(result_df)


@pytest.fixture(scope="module")
def outcomes(request, spark):
    """Submit all selected cases to a thread pool. Spark is mostly idle on small tables, so they parallelize well."""
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(max_workers=6)
    with checking_plans():
        yield {
            (case["name"], case["dataset"]): pool.submit(
                check,
                spark,
                case["name"],
                request.getfixturevalue(case["dataset"]),
                SETTINGS[case["dataset"]],
            )
            for case in cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize("dataset", SETTINGS)
def test_query(outcomes, name, dataset):
    outcomes[name, dataset].result()
