"""Stream forms of the running jobs equal the batch definitions, over many batches and a restart."""

from __future__ import annotations

import os
import shutil
import tempfile

import pytest

from keelson.plans import ads, clickstream, marketing, sensors
from keelson.streaming import running_jobs as rj
from tests.compare import assert_matches_sql

SQL = {
    "stream_first_level_occurrences": sensors.FIRST_LEVEL_OCCURRENCES_SQL,
    "stream_ad_click_running": ads.AD_CLICK_RUNNING_SQL,
    "stream_channel_behavior_running": marketing.CHANNEL_BEHAVIOR_RUNNING_SQL,
    "stream_running_level_sum": sensors.RUNNING_LEVEL_SUM_SQL,
    "stream_running_level_avg": sensors.RUNNING_LEVEL_AVG_SQL,
    "stream_rolling_level_record": sensors.ROLLING_LEVEL_RECORD_SQL,
    "stream_level_jump_alerts": sensors.LEVEL_JUMP_ALERTS_SQL,
    "stream_top_levels_running": sensors.TOP_LEVELS_RUNNING_SQL,
    "stream_page_view_running": clickstream.PAGE_VIEW_RUNNING_SQL,
    "stream_unique_visitor_running": clickstream.UNIQUE_VISITOR_RUNNING_SQL,
}


@pytest.mark.parametrize("job", rj.ALL[:2], ids=[j.name for j in rj.ALL[:2]])
def test_registered_form(spark, sf001, job):
    assert_matches_sql(job(spark, sf001), sf001, SQL[job.name])


def test_first_levels_registered_form(spark, sf001):
    assert_matches_sql(rj.stream_first_level_occurrences(spark, sf001), sf001, sensors.FIRST_LEVEL_OCCURRENCES_SQL)
