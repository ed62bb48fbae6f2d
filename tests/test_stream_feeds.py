"""Streams over topics, changing rules and silent sensors give the same rows in any batching and after a restart."""

from __future__ import annotations

import datetime as dt
import os
import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from keelson.plans import sensors, warehouse
from keelson.streaming import feeds
from keelson.streaming.runner import folder_stream
from tests import models
from tests.compare import assert_matches_sql, assert_same_rows


def run_in_two_parts(spark, files: list[pa.Table], scratch: str, run):
    """Feed the files one per batch, stopping and starting again halfway. ``run(stream, folder, ended)`` gives the result."""
    feed = os.path.join(scratch, "feed")
    os.makedirs(feed)
    for i, data in enumerate(files):
        path = os.path.join(feed, f"part-{i:04d}.parquet")
        pq.write_table(data, path)
        os.utime(path, (1_000_000 + i, 1_000_000 + i))
        if i in (len(files) // 2, len(files) - 1):
            stream = folder_stream(spark, feed, spark.read.parquet(path).schema, max_files_per_trigger=1)
            result = run(stream, os.path.join(scratch, "job"), i == len(files) - 1)
    return result


def table(base: str, name: str) -> pa.Table:
    return pq.read_table(os.path.join(base, f"{name}.parquet")).sort_by("seq")


def parts_of(data: pa.Table, n: int) -> list[pa.Table]:
    step = -(-data.num_rows // n)
    return [data.slice(i * step, step) for i in range(n)]


def rules_at(rules: list[dict], edits: list[dict], at) -> list[dict]:
    """The rules in force at a time, by applying all edits up to it."""
    now = {(r["source_table"], r["operate_type"]): r for r in rules}
    for edit in sorted(edits, key=lambda e: (e["edited_at"], e["seq"])):
        if edit["edited_at"] <= at:
            now[edit["source_table"], edit["operate_type"]] = edit
    return [r for r in now.values() if not r.get("deleted")]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_rules_apply_from_their_own_time(spark, data_root, scratch, folder):
    base = os.path.join(data_root, folder)
    changes, edits = table(base, "change_log_raw"), table(base, "rule_edits").to_pylist()
    rules = warehouse.sink_rules(spark, base)
    schema = spark.read.parquet(os.path.join(base, "rule_edits.parquet")).schema
    known = []

    def run(stream, job, ended):
        # The first run knows only the edits made so far; the rules are read again for every batch.
        known[:] = edits if ended else [e for e in edits if e["edited_at"] <= changes["received_at"][changes.num_rows * 3 // 4].as_py()]
        return feeds.run_rule_routing(
            stream, lambda: warehouse.rule_history(rules, spark.createDataFrame([tuple(e.values()) for e in known], schema)), job)

    got = run_in_two_parts(spark, parts_of(changes, 4), scratch, run)
    records = {r["seq"]: r for r in changes.to_pylist()}.values()
    start, cuts = [r.asDict() for r in rules.collect()], sorted({e["edited_at"] for e in edits})
    expected = []
    for low, high in zip([None, *cuts], [*cuts, None]):
        some = [(r["seq"], r["value"]) for r in records
                if (low is None or r["received_at"] >= low) and (high is None or r["received_at"] < high)]
        in_force = rules_at(start, edits, low or dt.datetime(1970, 1, 1, tzinfo=cuts[0].tzinfo))
        expected += [(seq, *rest) for seq, _, *rest in models.routed_changes(some, in_force)]
    assert_same_rows(got, ["seq", "sink_type", "sink_table", "sink_pk", "pk", "data"], expected, json_columns=("data",))


@pytest.mark.parametrize("partitions", [1, 3])
def test_detail_topics_whatever_the_partitions(spark, odd, scratch, partitions):
    """Messages of a device lie in several partitions, which are read at different paces; some are delivered twice."""
    r, messages = random.Random(partitions), table(odd, "app_log_raw").select(["seq", "value"]).to_pylist()
    lanes = [[] for _ in range(partitions)]
    for message in messages:
        lane = r.choice(lanes)
        lane.append(message)
        if r.random() < 0.05:
            r.choice(lanes).append(message)
    rows = [{"partition": p, "offset": i, **message} for p, lane in enumerate(lanes) for i, message in enumerate(lane)]
    files = []
    while rows:  # each batch goes on with some partitions only
        taken = []
        for p in r.sample(range(partitions), r.randint(1, partitions)):
            taken += [row for row in rows if row["partition"] == p][:r.randint(100, 900)]
        rows = [row for row in rows if row not in taken] if taken else rows
        if taken:
            files.append(pa.Table.from_pylist(taken, pa.schema(
                [("partition", pa.int32()), ("offset", pa.int64()), ("seq", pa.int64()), ("value", pa.string())])))
    sent = []
    got = run_in_two_parts(spark, files, scratch, lambda stream, job, ended: feeds.run_detail_feed(
        stream, job, partitions, ended, publish=lambda records: sent.append(records.count())))
    topics = {"start": "dwd_start_log", "display": "dwd_display_log", "page": "dwd_page_log"}
    expected = [(topics[route], seq, pos, record) for route, seq, pos, *_, record in
                models.app_log_rows({m["seq"]: (m["seq"], m["value"]) for m in messages}.values())]
    assert_same_rows(got, ["topic", "seq", "pos", "value"], expected, json_columns=("value",))
    assert sum(sent) == len(expected)


@pytest.mark.parametrize("batches", [1, 5])
def test_ticks_of_silent_and_late_sensors(spark, odd, scratch, batches):
    readings = table(odd, "sensor_readings")
    got = run_in_two_parts(spark, parts_of(readings, batches), scratch,
                           lambda stream, job, ended: feeds.run_heartbeats(stream, job, ended=ended))
    assert_matches_sql(got, odd, sensors.READING_HEARTBEATS_SQL)


def test_no_tick_ahead_of_the_clock(spark, scratch):
    schema = pa.schema([("id", pa.string()), ("ts", pa.int64())])
    files = [pa.Table.from_pylist(rows, schema) for rows in (
        [{"id": "a", "ts": 100}], [{"id": "b", "ts": 104}], [{"id": "a", "ts": 95}, {"id": "b", "ts": 90}])]
    ticks = []

    def run(stream, job, ended):
        result = feeds.run_heartbeats(stream, job, ended=False)
        ticks.append(sorted((row.id, int(row.tick_at.timestamp())) for row in result.collect()))

    run_in_two_parts(spark, files, scratch, run)
    assert ticks[0] == [("a", t) for t in range(101, 105)]
    assert ticks[1] == [("a", t) for t in range(96, 105)] + [("b", t) for t in range(91, 105)]
