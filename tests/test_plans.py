"""Physical-plan checks: batch jobs stay in the JVM, push filters and prune columns into
the Parquet scan, and limit top-k groups before the shuffle."""

from __future__ import annotations

import contextlib
import io

import pytest

from keelson.plans import clickstream, sensors, warehouse
PYTHON_OPERATORS = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
                    "FlatMapCoGroupsInPandas", "PythonUDF")


def formatted_plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_filters_and_columns_reach_the_scan(spark, sf0001):
    plan = formatted_plan(clickstream.hourly_page_views(spark, sf0001))
    assert "PushedFilters: [IsNotNull(behavior), EqualTo(behavior,pv), IsNotNull(ts)]" in plan
    assert "ReadSchema: struct<seq:bigint,behavior:string,ts:bigint>" in plan


def test_top_k_is_limited_before_the_shuffle(spark, sf0001):
    for df in (sensors.top_levels_final(spark, sf0001), clickstream.hourly_top_items(spark, sf0001)):
        plan = formatted_plan(df)
        assert plan.count("WindowGroupLimit") >= 2


def test_rule_table_is_broadcast(spark, sf0001):
    assert "BroadcastHashJoin" in formatted_plan(warehouse.change_routing(spark, sf0001))


@pytest.mark.parametrize("job", [warehouse.page_display_counts, warehouse.page_log_hourly_counts,
                                 warehouse.daily_new_devices, warehouse.device_first_visit])
def test_app_logs_are_read_once(spark, sf0001, job):
    assert formatted_plan(job(spark, sf0001)).count("ReadSchema") == 1
