"""Text, ingest, messaging and warehouse jobs against DuckDB or row-by-row Python models."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest

from keelson.plans import ingest, messaging, warehouse
from tests import models
from tests.compare import assert_matches_sql, assert_same_rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_change_log_filter(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    assert_matches_sql(warehouse.change_log_filter(spark, base), base, warehouse.CHANGE_LOG_FILTER_SQL,
                       json_columns=("data",))


def utc_naive(seconds):
    return dt.datetime.fromtimestamp(seconds, dt.timezone.utc).replace(tzinfo=None)


def _raw(spark, base, table, *cols):
    rows = spark.read.parquet(os.path.join(base, f"{table}.parquet")).dropDuplicates(["seq"]).collect()
    return [tuple(r[c] for c in cols) for r in rows]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_feed_line_ingest_matches_model(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    expected = models.feed_rows(_raw(spark, base, "feed_lines", "seq", "source", "line"))
    df = ingest.feed_line_ingest(spark, base)
    assert_same_rows(df, ["seq", "source", "ok", *models.COLUMNS], expected)


def test_feed_line_cases(spark):
    # Made-up feed lines covering each rejection rule.
    lines = [(1, "behavior", "1,2,3,pv,4,extra"), (2, "behavior", "1,2,3,pv"), (3, "behavior", "1,x,3,pv,4"),
             (4, "sensor", "s 1 2"), (5, "sensor", "s,1,2,,"), (6, "sensor", "s, 1,2"), (7, "ad_click", "1,2,,,+5"),
             (8, "sensor", "s,1,2147483648"), (9, "behavior", ""), (10, "sensor", "s  1 2")]
    df = spark.createDataFrame(lines, "seq long, source string, line string")
    got = {r["seq"]: r["ok"] for r in ingest.parse_lines(df).collect()}
    assert got == {1: True, 2: False, 3: False, 4: True, 5: True, 6: False, 7: True, 8: False, 9: False, 10: False}


def test_hot_key_partitions(spark, sf001):
    rows = messaging.hot_key_partitioning(spark, sf001).collect()
    for r in rows:
        hot = r["msg_key"] is not None and "hot_data" in r["msg_key"]
        assert r["hot"] == hot
        assert (r["partition"] == 3) if hot else (0 <= r["partition"] <= 2)
    again = {r["seq"]: r["partition"] for r in messaging.hot_key_partitioning(spark, sf001).collect()}
    assert again == {r["seq"]: r["partition"] for r in rows}
    single = messaging.hot_key_partitioning(spark, sf001, partitions=1).collect()
    assert {r["partition"] for r in single} == {0}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_app_log_split_matches_model(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    expected = models.app_log_rows(_raw(spark, base, "app_log_raw", "seq", "value"))
    df = warehouse.app_log_split(spark, base)
    assert_same_rows(df, ["route", "seq", "pos", "mid", "is_new", "page_id", "record"], expected,
                     json_columns=("record",))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_app_log_aggregates_match_model(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    raw = _raw(spark, base, "app_log_raw", "seq", "value")
    split = models.app_log_rows(raw)
    parsed = {seq: models.loads_object(v) for seq, v in raw}

    def ts_of(seq):
        ts = parsed[seq].get("ts")
        return int(ts // 1) if isinstance(ts, (int, float)) and not isinstance(ts, bool) else None

    displays = models.group_count([r for r in split if r[0] == "display"],
                                  lambda r: (r[5], models.as_text(json.loads(r[6]).get("item"))))
    assert_same_rows(warehouse.page_display_counts(spark, base), ["page_id", "item", "displays"],
                     [(k[0], k[1], n) for k, n in displays.items()])
    pages = models.group_count([r for r in split if r[0] == "page" and ts_of(r[1]) is not None],
                               lambda r: (r[5], ts_of(r[1]) - ts_of(r[1]) % 3600000))
    assert_same_rows(warehouse.page_log_hourly_counts(spark, base), ["page_id", "window_start", "window_end", "views"],
                     [(k[0], utc_naive(k[1] / 1000), utc_naive(k[1] / 1000 + 3600), n)
                      for k, n in pages.items()])
    new_days = {}
    for r in split:
        if r[0] == "start" and r[4] == "1" and r[3] is not None and ts_of(r[1]) is not None:
            new_days.setdefault(utc_naive(ts_of(r[1]) // 1000).date(), set()).add(r[3])
    assert_same_rows(warehouse.daily_new_devices(spark, base), ["day", "new_devices"],
                     [(d, len(m)) for d, m in new_days.items()])
    firsts = {}
    for seq, obj in sorted((s, o) for s, o in parsed.items() if o is not None):
        common = obj.get("common") if isinstance(obj.get("common"), dict) else {}
        mid = models.as_text(common.get("mid"))
        if mid is not None and common.get("is_new") == "1" and mid not in firsts:
            ts = ts_of(seq)
            firsts[mid] = (seq, None if ts is None else utc_naive(ts // 1000).date())
    assert_same_rows(warehouse.device_first_visit(spark, base), ["mid", "first_seq", "first_date"],
                     [(m, s, d) for m, (s, d) in firsts.items()])


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_change_routing_and_upsert_match_model(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    raw = _raw(spark, base, "change_log_raw", "seq", "value")
    rules = [r.asDict() for r in spark.read.parquet(os.path.join(base, "sink_rules.parquet")).collect()]
    routed = models.routed_changes(raw, rules)
    assert_same_rows(warehouse.change_routing(spark, base),
                     ["seq", "sink_type", "sink_table", "sink_pk", "pk", "data"],
                     [(s, st, t, spk, pk, d) for s, _, st, t, spk, pk, d in routed], json_columns=("data",))
    assert_same_rows(warehouse.dimension_upsert(spark, base), ["sink_table", "pk", "data", "last_seq"],
                     models.dimension_rows(routed), json_columns=("data",))


def test_hot_partition_load(spark, sf001):
    load = {r["partition"]: r for r in messaging.hot_partition_load(spark, sf001).collect()}
    assigned = messaging.hot_key_partitioning(spark, sf001).collect()
    assert sum(r["messages"] for r in load.values()) == len(assigned)
    assert load[3]["messages"] == sum(1 for r in assigned if r["hot"])
    assert set(load) <= {0, 1, 2, 3}


def test_write_routes(spark, scratch):
    from keelson.plans import sensors
    split = spark.createDataFrame([(1, "high", "a", 5, 40), (2, "low", "b", None, 3)],
                                  "seq long, route string, id string, ts long, vc int")
    high, low = os.path.join(scratch, "high"), os.path.join(scratch, "low")
    sensors.write_level_split(split, high, low)
    assert [tuple(r) for r in spark.read.parquet(high).collect()] == [(1, "a", 5, 40)]
    assert [tuple(r) for r in spark.read.parquet(low).collect()] == [(2, "b", 3)]


def test_load_records_tick_layout(spark):
    from keelson.plans.ingest import load_records
    # Made-up keyed ticks: key and a millisecond clock, space separated.
    lines = spark.createDataFrame([(1, "k1 1000"), (2, "k2 x"), (3, "k3 2000 extra"), (4, "k4")],
                                  "seq long, line string")
    got = {r["seq"]: (r["ok"], r["key"], r["ts"])
           for r in load_records(lines, [("key", None), ("ts", "bigint")], sep=" ").collect()}
    assert got == {1: (True, "k1", 1000), 2: (False, None, None), 3: (True, "k3", 2000), 4: (False, None, None)}


def test_with_event_time(spark):
    from keelson.functions.timecols import MILLISECOND, with_event_time
    df = spark.createDataFrame([(1, 1500)], "seq long, ts long")
    row = with_event_time(df, "ts", MILLISECOND, "1 second").first()
    assert row["event_time"].timestamp() == 1.5
