"""Writers for multi-output jobs, and heartbeats with a longer tick period."""

from __future__ import annotations

import datetime as dt
import os
import random

from pyspark.sql import functions as F

from keelson.plans import ingest, messaging, sensors, warehouse
from tests.compare import assert_matches_sql, assert_same_rows


def test_write_ingested(spark, odd, scratch):
    lines = spark.read.parquet(os.path.join(odd, "feed_lines.parquet"))
    paths = ingest.write_ingested(lines, scratch)
    parsed = ingest.feed_line_ingest(spark, odd)
    for source, layout in ingest.LAYOUTS.items():
        want = parsed.where((F.col("source") == source) & F.col("ok")).select("seq", *[n for n, _ in layout])
        assert_same_rows(spark.read.parquet(paths[source]), want.columns, want.collect())
    rejected = spark.read.parquet(paths["quarantine"])
    assert rejected.count() == parsed.where(~F.col("ok")).count()
    assert set(rejected.columns) == {"seq", "source", "line"}


def test_write_app_log_routes(spark, odd, scratch):
    paths = warehouse.write_app_log_routes(warehouse.app_log_split(spark, odd),
                                           warehouse.rejected_app_logs(spark, odd), scratch)
    split = warehouse.app_log_split(spark, odd)
    for route in ("start", "display", "page"):
        assert spark.read.parquet(paths[route]).count() == split.where(F.col("route") == route).count()
    raw = spark.read.parquet(os.path.join(odd, "app_log_raw.parquet")).dropDuplicates(["seq"]).count()
    seqs = split.select("seq").distinct().count()
    assert spark.read.parquet(paths["quarantine"]).count() == raw - seqs


def test_archive_by_day(spark, odd, scratch):
    archive = messaging.raw_log_archive(spark, odd)
    path = os.path.join(scratch, "archive")
    messaging.archive_logs(archive, path, file_bytes=64 * 1024, mode="overwrite")
    back = spark.read.parquet(path).select("day", "seq", "received_at", "value")
    assert_matches_sql(back, odd, messaging.RAW_LOG_ARCHIVE_SQL)
    days = [d for d in os.listdir(path) if d.startswith("day=")]
    assert len(days) == archive.select("day").distinct().count()
    for day in days:
        for name in os.listdir(os.path.join(path, day)):
            if name.endswith(".parquet"):
                assert os.path.getsize(os.path.join(path, day, name)) <= 64 * 1024 * 2
    # Writing the same input again replaces the day folders instead of adding copies.
    messaging.archive_logs(archive, path, file_bytes=64 * 1024, mode="overwrite")
    assert spark.read.parquet(path).count() == archive.count()


def test_a_large_day_is_written_as_many_files(spark, scratch):
    """Files are cut by bytes: one very long record does not make the others small. Texts are random, so they don't shrink."""
    r = random.Random(1)
    rows = [(dt.date(2024, 1, 1 + (i % 50 == 0)), i, dt.datetime(2024, 1, 1), r.randbytes(500).hex()) for i in range(2000)]
    rows.append((dt.date(2024, 1, 3), 2000, dt.datetime(2024, 1, 3), r.randbytes(50_000).hex()))
    archive = spark.createDataFrame(rows, "day date, seq long, received_at timestamp, value string")
    messaging.archive_logs(archive, scratch, file_bytes=400_000, mode="overwrite")
    files = {day: [name for name in os.listdir(os.path.join(scratch, day)) if name.endswith(".parquet")]
             for day in os.listdir(scratch) if day.startswith("day=")}
    assert {day: len(names) for day, names in files.items()} == {"day=2024-01-01": 10, "day=2024-01-02": 1, "day=2024-01-03": 1}
    assert all(os.path.getsize(os.path.join(scratch, day, name)) < 400_000 for day, names in files.items() for name in names)
    assert spark.read.parquet(scratch).count() == len(rows)
    messaging.archive_logs(archive.limit(0), os.path.join(scratch, "empty"))
    undated = messaging.file_sized(archive.withColumn("day", F.lit(None).cast("date")))
    assert undated.count() == len(rows)


def test_dimension_tables(spark, odd, scratch):
    routed = warehouse.route_changes(warehouse.parsed_changes(spark, odd), warehouse.sink_rules(spark, odd))
    state = warehouse.current_dimension_rows(routed)
    path = os.path.join(scratch, "dims")
    warehouse.write_dimension_tables(state, path)
    tables = {d.split("=", 1)[1] for d in os.listdir(path) if d.startswith("sink_table=")}
    assert tables == {r["sink_table"] for r in state.select("sink_table").distinct().collect()}
    merged = warehouse.merge_dimension_state(spark.read.parquet(path), state)
    assert merged.count() == state.count()


def test_heartbeats_every_two_seconds(spark, scratch):
    rows = [(1, "a", 10, 1), (2, "a", 13, 1), (3, "b", 5, 1)]
    df = spark.createDataFrame(rows, "seq long, id string, ts long, vc int")
    path = scratch
    df.write.parquet(os.path.join(path, "sensor_readings.parquet"))
    got = sorted((r["id"], int(r["tick_at"].timestamp()))
                 for r in sensors.reading_heartbeats(spark, path, every=2, tail=10, chunk=4).collect())
    want = set()
    for _, key, ts, _ in rows:
        until = max(t for _, k, t, _ in rows if k == key) + 10
        want |= {(key, t) for t in range(ts + 2, until + 1, 2)}
    assert got == sorted(want)
