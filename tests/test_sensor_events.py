"""Late data, the control switch and rising alerts: SQL, worked examples and a row-by-row model."""

from __future__ import annotations

from collections import defaultdict

import pytest

from keelson.operators import alerts, lateness
from keelson.plans import sensor_events as se
from tests.compare import assert_matches_sql

SQL_JOBS = [
    (se.lateness_classes, se.LATENESS_CLASSES_SQL),
    (se.late_sensor_rows, se.LATE_SENSOR_ROWS_SQL),
    (se.late_window_summaries, se.LATE_WINDOW_SUMMARIES_SQL),
    (se.late_window_sums, se.LATE_WINDOW_SUMS_SQL),
    (se.late_window_counts, se.LATE_WINDOW_COUNTS_SQL),
    (se.switch_labels, se.SWITCH_LABELS_SQL),
]
IDS = [j.__name__ for j, _ in SQL_JOBS]


@pytest.mark.parametrize("job,sql", SQL_JOBS, ids=IDS)
def test_matches_sql(spark, sf001, job, sql):
    assert_matches_sql(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("job,sql", SQL_JOBS, ids=IDS)
def test_matches_sql_on_odd_rows(spark, odd, job, sql):
    assert_matches_sql(job(spark, odd), odd, sql)


@pytest.mark.parametrize("job,sql", SQL_JOBS[:3], ids=IDS[:3])
def test_lateness_across_many_buckets(spark, odd, job, sql):
    assert_matches_sql(job(spark, odd, buckets=31), odd, sql)


def test_switch_labels_with_small_buckets_and_many_salts(spark, odd):
    df = se.switch_labels(spark, odd, bucket_size=600, rows_per_task=7)
    assert_matches_sql(df, odd, se.SWITCH_LABELS_SQL)


def test_lateness_worked_example(spark):
    # seq, ts, vc for one sensor; windows of 10 s, 2 s delay, 2 s lateness.
    rows = [(1, 1, 1), (2, 9, 2), (3, 12, 3), (4, 5, 4), (5, 14, 5), (6, 3, 6), (7, 25, 7)]
    df = spark.createDataFrame([(s, "a", t, v) for s, t, v in rows], "seq long, id string, ts long, vc int")
    classes = {r["seq"]: r["class"] for r in lateness.classify(df, 10, 2, 2).collect()}
    assert classes == {1: "on_time", 2: "on_time", 3: "on_time", 4: "late_allowed", 5: "on_time",
                       6: "too_late", 7: "on_time"}
    fired = lateness.firings(lateness.classify(df, 10, 2, 2), ["id"], "vc").collect()
    got = sorted((r["_start"], r["revision"], r["n"], r["value_sum"]) for r in fired)
    assert got == [(0, 0, 2, 3), (0, 1, 3, 7), (10, 0, 2, 8), (20, 0, 1, 7)]


def test_watermark_is_shared_by_all_sensors(spark):
    rows = [(1, "a", 1), (2, "a", 9), (3, "b", 12), (4, "a", 5), (5, "b", 14), (6, "a", 3), (7, "a", 25)]
    df = spark.createDataFrame([(s, k, t, 0) for s, k, t in rows], "seq long, id string, ts long, vc int")
    classes = [r["class"] for r in lateness.classify(df, 10, 2, 2).orderBy("seq").collect()]
    assert classes == ["on_time", "on_time", "on_time", "late_allowed", "on_time", "too_late", "on_time"]


READINGS = [(0, 5), (4, 5), (12, 6), (15, 4), (16, 7), (30, 8)]


@pytest.mark.parametrize("slots_per_bucket", [1, 2, 4096])
@pytest.mark.parametrize("first_arms,expected", [(True, [10, 26, 40]), (False, [14, 26, 40])])
def test_rising_alert_examples(spark, first_arms, expected, slots_per_bucket):
    df = spark.createDataFrame([(i, "s", t, v) for i, (t, v) in enumerate(READINGS)],
                               "seq long, id string, ts long, vc int")
    got = sorted(int(r["alert_at"].timestamp()) for r in alerts.rising_alerts(
        df, ["id"], first_arms=first_arms, slots_per_bucket=slots_per_bucket).collect())
    assert got == expected
    cut = alerts.rising_alerts(df, ["id"], first_arms=first_arms, horizon=30,
                               slots_per_bucket=slots_per_bucket).collect()
    assert sorted(int(r["alert_at"].timestamp()) for r in cut) == expected[:2]


def rising_model(rows, first_arms: bool, hold: int = 10):
    """Row-by-row model: rows are (seq, id, ts, vc) records, one per seq."""
    per_id = defaultdict(list)
    for seq, key, ts, vc in rows:
        if vc is not None:
            per_id[key].append((ts, seq, vc))
    fired = set()
    for key, readings in per_id.items():
        last, armed = None, None
        for ts, _, vc in sorted(readings):
            if armed is not None and armed + hold <= ts:
                fired.add((key, armed, armed + hold))
                armed = None
            if last is not None and vc < last:
                armed = None
            elif (last is None and first_arms) or (last is not None and vc >= last):
                if armed is None:
                    armed = ts
            last = vc
        if armed is not None:
            fired.add((key, armed, armed + hold))
    return fired


@pytest.mark.parametrize("first_arms", [True, False])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_rising_alerts_match_row_model(spark, data_root, folder, first_arms):
    import os
    base = os.path.join(data_root, folder)
    job = se.rising_level_alerts if first_arms else se.confirmed_rising_alerts
    got = {(r["id"], int(r["armed_at"].timestamp()), int(r["alert_at"].timestamp()))
           for r in job(spark, base, buckets=101).collect()}
    raw_rows = spark.read.parquet(os.path.join(base, "sensor_readings.parquet")).dropDuplicates(["seq"])
    few_slots = alerts.rising_alerts(raw_rows, ["id"], first_arms=first_arms, slots_per_bucket=3).collect()
    assert {(r["id"], int(r["armed_at"].timestamp()), int(r["alert_at"].timestamp())) for r in few_slots} == got
    raw = spark.read.parquet(os.path.join(base, "sensor_readings.parquet")).dropDuplicates(["seq"]).collect()
    assert got == rising_model([(r["seq"], r["id"], r["ts"], r["vc"]) for r in raw], first_arms)


def test_rising_alerts_lay_readings_out_once(spark):
    """Readings are read for the bucket edges and for the alerts only; copies, null levels and a null sensor included."""
    levels = [(0, 5), (4, 5), (12, 6), (13, None), (15, 4), (16, 7), (30, 8)]
    rows = [(10 * i + j, key, ts, vc) for i, key in enumerate(["a", None]) for j, (ts, vc) in enumerate(levels)] * 2
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    df = spark.createDataFrame(rows, "seq long, id string, ts long, vc int")
    got = alerts.rising_alerts(df.mapInArrow(counted, df.schema), ["id"], first_arms=False, slots_per_bucket=1).collect()
    assert sorted((r["id"] or "", int(r["alert_at"].timestamp())) for r in got) == [
        (key, at) for key in ("", "a") for at in (14, 26, 40)]
    assert read.value == 2 * len(rows)
