"""Streams keep records that arrive out of order, and refuse to go on without their state."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from keelson.streaming import running_jobs as rj
from keelson.streaming.runner import folder_stream


def add_batch(folder, number, columns):
    """One more file of the feed, newer than the ones before; the stream reads a file per batch."""
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, f"part-{number:04d}.parquet")
    pq.write_table(pa.table(columns), path)
    os.utime(path, (1_000_000 + number, 1_000_000 + number))


def stream(spark, folder):
    return folder_stream(spark, folder, spark.read.parquet(folder).schema, max_files_per_trigger=1)


def readings(*rows):
    seq, name, ts, vc = zip(*rows)
    return {"seq": pa.array(seq, pa.int64()), "id": list(name), "ts": pa.array(ts, pa.int64()),
            "vc": pa.array(vc, pa.int32())}


@pytest.fixture()
def late_readings(tmp_path):
    """Number 5 comes after 10 and 11, with a second copy of 10."""
    feed = str(tmp_path / "feed")
    add_batch(feed, 0, readings((10, "a", 100, 1), (11, "a", 101, 2)))
    add_batch(feed, 1, readings((5, "a", 102, 4), (10, "a", 100, 1), (12, "a", 103, 8)))
    return feed


def test_running_sum_counts_a_late_record_once(spark, late_readings, tmp_path):
    out = rj.stream_running_level_sum.run(stream(spark, late_readings), str(tmp_path / "job"))
    assert {(r["seq"], r["vc_sum"]) for r in out.collect()} == {(10, 1), (11, 3), (5, 7), (12, 15)}


def test_feed_without_usable_rows_gives_an_empty_result(spark, tmp_path):
    feed = str(tmp_path / "feed")
    add_batch(feed, 0, readings((1, "a", 100, None)))
    out = rj.stream_running_level_sum.run(stream(spark, feed), str(tmp_path / "job"))
    assert out.count() == 0


@pytest.mark.parametrize("lost", ["state", "seen"])
def test_lost_state_is_an_error(spark, tmp_path, lost):
    feed, job = str(tmp_path / "feed"), str(tmp_path / "job")
    add_batch(feed, 0, readings((1, "a", 100, 1)))
    rj.stream_running_level_sum.run(stream(spark, feed), job)
    os.rename(os.path.join(job, lost), os.path.join(job, f"{lost}-moved"))
    add_batch(feed, 1, readings((2, "a", 101, 1)))
    with pytest.raises(Exception, match="is missing; restore it"):
        rj.stream_running_level_sum.run(stream(spark, feed), job)
