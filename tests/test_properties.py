"""Property tests: random small inputs against row-by-row Python models.

Inputs include ties, repeated levels, copies of a record under the same
``seq``, and arrival order unrelated to event time. Tiny buckets force every
carry between buckets to be exercised.
"""

from __future__ import annotations

from collections import defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from keelson.operators import alerts, asof, lateness, scan
from tests.test_sensor_events import rising_model

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))

readings = st.lists(st.tuples(st.sampled_from(["a", "b", "c"]), st.integers(0, 60), st.integers(0, 40)),
                    min_size=1, max_size=40)


def to_rows(items, copies=()):
    rows = [(seq, key, ts, vc) for seq, (key, ts, vc) in enumerate(items, start=1)]
    return rows + [rows[i % len(rows)] for i in copies]


def frame(spark, rows):
    return spark.createDataFrame(rows, "seq long, id string, ts long, vc int")


@SETTINGS
@given(items=readings, copies=st.lists(st.integers(0, 100), max_size=5), size=st.integers(1, 9))
def test_running_top_matches_model(spark, items, copies, size):
    rows = to_rows(items, copies)
    got = {r["seq"]: r["top"] for r in scan.running_top(frame(spark, rows), ["id"], ["seq"], "vc", "top",
                                                         buckets=size).collect()}
    seen = defaultdict(list)
    want = {}
    for seq, key, _, vc in sorted(set(rows)):
        seen[key].append(vc)
        want[seq] = sorted(seen[key], reverse=True)[:3]
    assert got == want


def firing_model(rows, size=10, delay=2, late=2):
    """Classes and firings by walking records in seq order with the shared watermark."""
    high = None
    classes = {}
    for seq, key, ts, vc in sorted(set(rows)):
        end = ts - ts % size + size
        if high is None or high - delay < end:
            classes[seq] = "on_time"
        elif high - delay < end + late:
            classes[seq] = "late_allowed"
        else:
            classes[seq] = "too_late"
        high = ts if high is None else max(high, ts)
    windows = defaultdict(list)
    for seq, key, ts, vc in sorted(set(rows)):
        if classes[seq] != "too_late":
            windows[(key, ts - ts % size)].append((seq, classes[seq], vc))
    fired = set()
    for (key, start), members in windows.items():
        on = [m for m in members if m[1] == "on_time"]
        cuts = ([on[-1][0]] if on else []) + [m[0] for m in members if m[1] == "late_allowed"]
        for revision, cut in enumerate(cuts):
            included = [m for m in members if m[1] == "on_time" or m[0] <= cut]
            fired.add((key, start, revision, len(included), included[0][0]))
    return classes, fired


@SETTINGS
@given(items=readings, copies=st.lists(st.integers(0, 100), max_size=5), size=st.integers(1, 7))
def test_lateness_matches_model(spark, items, copies, size):
    rows = to_rows(items, copies)
    classified = lateness.classify(frame(spark, rows), 10, 2, 2, buckets=size)
    classes, fired = firing_model(rows)
    assert {r["seq"]: r["class"] for r in classified.collect()} == classes
    got = {(r["id"], r["_start"], r["revision"], r["n"], r["first"]["seq"])
           for r in lateness.firings(classified, ["id"], "vc").collect()}
    assert got == fired


@SETTINGS
@given(items=readings, first_arms=st.booleans(), slots=st.integers(1, 4), size=st.integers(1, 9))
def test_rising_alerts_match_model(spark, items, first_arms, slots, size):
    rows = to_rows(items)
    got = {(r["id"], int(r["armed_at"].timestamp()), int(r["alert_at"].timestamp()))
           for r in alerts.rising_alerts(frame(spark, rows), ["id"], first_arms=first_arms, hold=4,
                                         buckets=size, slots_per_bucket=slots).collect()}
    assert got == rising_model(rows, first_arms, hold=4)


@SETTINGS
@given(items=readings, controls=st.lists(st.tuples(st.integers(0, 60), st.sampled_from(["1", "2", "x", " 1"])),
                                         max_size=12),
       bucket=st.integers(1, 25), per_task=st.integers(1, 8))
def test_latest_control_matches_model(spark, items, controls, bucket, per_task):
    rows = to_rows(items)
    ctl = [(1000 + i, ts, v) for i, (ts, v) in enumerate(controls)]
    control = spark.createDataFrame(ctl, "seq long, ts long, value string")
    got = {r["seq"]: r["latest"] for r in asof.latest_control(frame(spark, rows), control, out="latest",
                                                              bucket_size=bucket, rows_per_task=per_task).collect()}
    want = {}
    for seq, _, ts, _ in rows:
        best = max(((c_ts, c_seq, v) for c_seq, c_ts, v in ctl if c_ts <= ts), default=None)
        want[seq] = None if best is None else best[2]
    assert got == want


@SETTINGS
@given(flags=st.lists(st.tuples(st.sampled_from(["m1", "m2", None]), st.sampled_from(["1", "0", "", None])),
                      min_size=1, max_size=25))
def test_new_flag_repair_matches_model(spark, flags):
    import json
    from keelson.plans import warehouse
    # Made-up app-log records covering devices, missing ids and flag values.
    records = []
    for seq, (mid, flag) in enumerate(flags, start=1):
        common = {}
        if mid is not None:
            common["mid"] = mid
        if flag is not None:
            common["is_new"] = flag
        records.append((seq, json.dumps({"common": common, "page": {"page_id": "home"}, "ts": seq})))
    logs = spark.createDataFrame(records, "seq long, value string")
    got = {r["seq"]: r["is_new"] for r in warehouse.repair_new_flag(warehouse.parse_payloads(logs)).collect()}
    seen, want = set(), {}
    for seq, (mid, flag) in enumerate(flags, start=1):
        if flag == "1" and mid is not None:
            want[seq] = "0" if mid in seen else "1"
            seen.add(mid)
        else:
            want[seq] = flag
    assert got == want


field = st.one_of(st.integers(-2**64, 2**64).map(str), st.sampled_from(["", " 1", "+7", "-0", "n/a", "pv", "1.5", "x y"]))
feed_line = st.tuples(st.sampled_from(["behavior", "ad_click", "sensor", "other"]),
                      st.lists(field, max_size=7), st.sampled_from([",", " "]), st.sampled_from(["", ",", ",,", " "]))


@SETTINGS
@given(lines=st.lists(feed_line, min_size=1, max_size=30))
def test_feed_lines_match_model(spark, lines):
    from keelson.plans import ingest
    from tests import models
    # Made-up delimited lines mixing valid, padded, signed, oversized and junk fields.
    rows = [(i, source, sep.join(fields) + tail) for i, (source, fields, sep, tail) in enumerate(lines)]
    df = spark.createDataFrame(rows, "seq long, source string, line string")
    got = sorted(tuple(r) for r in ingest.parse_lines(df).collect())
    assert got == sorted(models.feed_rows(rows))
