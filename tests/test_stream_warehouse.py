"""Warehouse stream jobs equal their batch definitions over many batches and a restart."""

from __future__ import annotations

import datetime
import os
import shutil
import tempfile

import pytest
from keelson.streaming import warehouse_jobs as wj
from keelson.streaming.runner import folder_stream
from tests.compare import assert_matches_sql


def test_window_outputs(spark, odd, scratch):
    from keelson.plans import sensor_events
    fired, late = os.path.join(scratch, "fired"), os.path.join(scratch, "late")
    sensor_events.write_window_outputs(spark, odd, fired, late)
    assert_matches_sql(spark.read.parquet(late), odd, sensor_events.LATE_SENSOR_ROWS_SQL)
    sums = spark.read.parquet(fired).select("id", "window_start", "window_end", "revision", "vc_sum")
    assert_matches_sql(sums, odd, sensor_events.LATE_WINDOW_SUMS_SQL)


def test_records_in_any_order_are_archived_once(spark, scratch):
    feed = os.path.join(scratch, "feed")
    schema = "seq long, received_at timestamp, value string"
    day, forwarded = datetime.datetime(2024, 1, 1), []
    for seqs in ([10, 11], [5, 12, 10], [1 << 30, 4, 5]):
        spark.createDataFrame([(seq, day, f"made up {seq}") for seq in seqs], schema).coalesce(1).write.mode("append").parquet(feed)
        out = wj.run_raw_log_archive(
            folder_stream(spark, feed, spark.read.parquet(feed).schema), os.path.join(scratch, "job"),
            lambda records: forwarded.extend((row.seq, row.value) for row in records.collect()))
    assert sorted(row.seq for row in out.collect()) == [4, 5, 10, 11, 12, 1 << 30]
    assert sorted(forwarded) == [(seq, f"made up {seq}") for seq in (4, 5, 10, 11, 12, 1 << 30)]
