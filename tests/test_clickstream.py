"""Behaviour-log traffic jobs against DuckDB, plus bucketed-scan edge cases."""

from __future__ import annotations

import pytest

from keelson.plans import clickstream as cs
from tests.compare import assert_matches_sql, duckdb_rows

SQL_JOBS = [
    (cs.page_view_count, cs.PAGE_VIEW_COUNT_SQL),
    (cs.unique_visitor_count, cs.UNIQUE_VISITOR_COUNT_SQL),
    (cs.hourly_page_views, cs.HOURLY_PAGE_VIEWS_SQL),
    (cs.salted_hourly_page_views, cs.SALTED_HOURLY_PAGE_VIEWS_SQL),
    (cs.hourly_unique_visitors, cs.HOURLY_UNIQUE_VISITORS_SQL),
    (cs.hourly_behavior_counts, cs.HOURLY_BEHAVIOR_COUNTS_SQL),
    (cs.hourly_top_items, cs.HOURLY_TOP_ITEMS_SQL),
    (cs.category_page_views, cs.CATEGORY_PAGE_VIEWS_SQL),
    (cs.page_view_running, cs.PAGE_VIEW_RUNNING_SQL),
    (cs.unique_visitor_running, cs.UNIQUE_VISITOR_RUNNING_SQL),
]


@pytest.mark.parametrize("job,sql", SQL_JOBS, ids=[j.__name__ for j, _ in SQL_JOBS])
def test_matches_sql(spark, sf001, job, sql):
    assert_matches_sql(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("job,sql", SQL_JOBS, ids=[j.__name__ for j, _ in SQL_JOBS])
def test_matches_sql_on_odd_rows(spark, odd, job, sql):
    assert_matches_sql(job(spark, odd), odd, sql)


@pytest.mark.parametrize("job,sql", [
    (cs.page_view_running, cs.PAGE_VIEW_RUNNING_SQL),
    (cs.unique_visitor_running, cs.UNIQUE_VISITOR_RUNNING_SQL),
])
def test_running_jobs_across_many_buckets(spark, odd, job, sql):
    # Tiny buckets force carries across hundreds of bucket boundaries.
    assert_matches_sql(job(spark, odd, buckets=37), odd, sql)


def test_approx_unique_visitors_within_five_percent(spark, sf001):
    approx = {r["window_start"]: r["uv"] for r in cs.approx_hourly_unique_visitors(spark, sf001).collect()}
    _, exact = duckdb_rows(sf001, cs.HOURLY_UNIQUE_VISITORS_SQL)
    exact = {r[0]: r[2] for r in exact}
    assert set(approx) == set(exact)
    for hour, uv in exact.items():
        assert abs(approx[hour] - uv) <= 0.05 * uv
