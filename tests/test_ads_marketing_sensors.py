"""Ad, marketing and sensor jobs against DuckDB on generated and odd tables."""

from __future__ import annotations

import pytest

from keelson.plans import ads, marketing, sensors
from tests.compare import assert_matches_sql

SQL_JOBS = [
    (ads.ad_clicks_by_province, ads.AD_CLICKS_BY_PROVINCE_SQL),
    (ads.ad_click_running, ads.AD_CLICK_RUNNING_SQL),
    (ads.ad_unique_clickers, ads.AD_UNIQUE_CLICKERS_SQL),
    (ads.hourly_ad_clicks, ads.HOURLY_AD_CLICKS_SQL),
    (marketing.channel_behavior_counts, marketing.CHANNEL_BEHAVIOR_COUNTS_SQL),
    (marketing.channel_behavior_running, marketing.CHANNEL_BEHAVIOR_RUNNING_SQL),
    (marketing.hourly_channel_counts, marketing.HOURLY_CHANNEL_COUNTS_SQL),
    (sensors.running_level_sum, sensors.RUNNING_LEVEL_SUM_SQL),
    (sensors.running_level_avg, sensors.RUNNING_LEVEL_AVG_SQL),
    (sensors.rolling_level_record, sensors.ROLLING_LEVEL_RECORD_SQL),
    (sensors.level_jump_alerts, sensors.LEVEL_JUMP_ALERTS_SQL),
    (sensors.top_levels_running, sensors.TOP_LEVELS_RUNNING_SQL),
    (sensors.top_levels_final, sensors.TOP_LEVELS_FINAL_SQL),
    (sensors.first_level_occurrences, sensors.FIRST_LEVEL_OCCURRENCES_SQL),
    (sensors.level_threshold_split, sensors.LEVEL_THRESHOLD_SPLIT_SQL),
    (sensors.tumbling_level_sum, sensors.TUMBLING_LEVEL_SUM_SQL),
    (sensors.sliding_reading_counts, sensors.SLIDING_READING_COUNTS_SQL),
    (sensors.fine_sliding_reading_counts, sensors.FINE_SLIDING_READING_COUNTS_SQL),
    (sensors.window_first_readings, sensors.WINDOW_FIRST_READINGS_SQL),
]
IDS = [j.__name__ for j, _ in SQL_JOBS]


@pytest.mark.parametrize("job,sql", SQL_JOBS, ids=IDS)
def test_matches_sql(spark, sf001, job, sql):
    assert_matches_sql(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("job,sql", SQL_JOBS, ids=IDS)
def test_matches_sql_on_odd_rows(spark, odd, job, sql):
    assert_matches_sql(job(spark, odd), odd, sql)


RUNNING = [(j, s) for j, s in SQL_JOBS if "buckets" in j.__code__.co_varnames]


@pytest.mark.parametrize("job,sql", RUNNING, ids=[j.__name__ for j, _ in RUNNING])
def test_running_jobs_across_many_buckets(spark, odd, job, sql):
    # Tiny buckets make a hot key span many buckets, exercising every carry.
    assert_matches_sql(job(spark, odd, buckets=29), odd, sql)


def test_heartbeats_match_sql(spark, sf0001):
    assert_matches_sql(sensors.reading_heartbeats(spark, sf0001, chunk=97), sf0001, sensors.READING_HEARTBEATS_SQL)
