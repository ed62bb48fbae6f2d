"""Sensor jobs driven by time: late data, the control switch and rising-level alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.functions.timecols import to_timestamp
from keelson.operators import alerts, asof, lateness
from keelson.plans.sensors import sensor_readings
from keelson.sources.tables import one_per_seq, read_table

WINDOW = 10
DELAY = 2
LATENESS = 2


def classified_readings(spark: SparkSession, base: str, delay: int = DELAY,
                        buckets: int | None = None) -> DataFrame:
    rows = sensor_readings(spark, base).select("seq", "id", "ts", "vc")
    return lateness.classify(rows, WINDOW, delay, LATENESS, buckets=buckets)


def lateness_classes(spark: SparkSession, base: str, buckets: int | None = None) -> DataFrame:
    """Each reading's class for its 10 s window under the shared watermark (2 s delay, 2 s lateness)."""
    rows = classified_readings(spark, base, buckets=buckets)
    return rows.select("seq", "id", "ts", to_timestamp("_start").alias("window_start"), "class")


_CLASSES_CTE = """
WITH r AS (SELECT DISTINCT * FROM sensor_readings),
c AS (SELECT *, max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m,
             ts - ts % 10 AS ws FROM r),
k AS (SELECT *, CASE WHEN m IS NULL OR m - {delay} < ws + 10 THEN 'on_time'
                     WHEN m - {delay} < ws + 12 THEN 'late_allowed' ELSE 'too_late' END AS class FROM c)
"""

LATENESS_CLASSES_SQL = _CLASSES_CTE.format(delay=2) + """
SELECT seq, id, ts, make_timestamp(ws * 1000000) AS window_start, class FROM k
"""


def late_sensor_rows(spark: SparkSession, base: str, buckets: int | None = None) -> DataFrame:
    """Readings that arrive after their window was discarded (the late side output)."""
    rows = classified_readings(spark, base, buckets=buckets)
    return rows.where(F.col("class") == lateness.TOO_LATE).select("seq", "id", "ts", "vc")


LATE_SENSOR_ROWS_SQL = _CLASSES_CTE.format(delay=2) + """
SELECT seq, id, ts, vc FROM k WHERE class = 'too_late'
"""


def _window_firings(spark: SparkSession, base: str, delay: int, buckets: int | None) -> DataFrame:
    fired = lateness.firings(classified_readings(spark, base, delay, buckets), ["id"], "vc")
    return fired.select("id", to_timestamp("_start").alias("window_start"), to_timestamp("_end").alias("window_end"),
                        "revision", "n", "first", "value_sum")


def late_window_summaries(spark: SparkSession, base: str, buckets: int | None = None) -> DataFrame:
    """Each window's count and first reading at its firing, then one revision per allowed late reading."""
    fired = _window_firings(spark, base, DELAY, buckets)
    return fired.select("id", "window_start", "window_end", "revision", "n",
                        F.col("first.ts").alias("first_ts"), F.col("first.vc").alias("first_vc"))


_FIRINGS_SQL = """,
kept AS (SELECT * FROM k WHERE class <> 'too_late'),
f AS (SELECT DISTINCT id, ws, NULL::BIGINT AS fseq FROM kept WHERE class = 'on_time'
      UNION ALL SELECT id, ws, seq FROM kept WHERE class = 'late_allowed'),
g AS (SELECT f.id, f.ws, f.fseq, count(*) AS n, arg_min(k2.ts, k2.seq) AS first_ts,
             arg_min_null(k2.vc, k2.seq) AS first_vc, sum(k2.vc)::BIGINT AS vc_sum
      FROM f JOIN kept k2 ON k2.id = f.id AND k2.ws = f.ws AND (k2.class = 'on_time' OR k2.seq <= f.fseq)
      GROUP BY f.id, f.ws, f.fseq)
SELECT id, make_timestamp(ws * 1000000) AS window_start, make_timestamp((ws + 10) * 1000000) AS window_end,
       (row_number() OVER (PARTITION BY id, ws ORDER BY fseq NULLS FIRST) - 1)::INTEGER AS revision, {columns}
FROM g
"""

LATE_WINDOW_SUMMARIES_SQL = _CLASSES_CTE.format(delay=2) + _FIRINGS_SQL.format(columns="n, first_ts, first_vc")


def write_window_outputs(spark: SparkSession, base: str, firings_path: str, late_path: str, delay: int = DELAY,
                         mode: str = "errorifexists") -> None:
    """Write window firings (with revisions) to one output and too-late readings to a separate late output.

    Readings are classified once and kept while both outputs are written.
    """
    classified = classified_readings(spark, base, delay).persist()
    try:
        fired = lateness.firings(classified, ["id"], "vc")
        fired.select("id", to_timestamp("_start").alias("window_start"), to_timestamp("_end").alias("window_end"),
                     "revision", "n", F.col("first.ts").alias("first_ts"), F.col("first.vc").alias("first_vc"),
                     F.col("value_sum").cast("bigint").alias("vc_sum")).write.mode(mode).parquet(firings_path)
        classified.where(F.col("class") == lateness.TOO_LATE).select("seq", "id", "ts", "vc") \
            .write.mode(mode).parquet(late_path)
    finally:
        classified.unpersist()


def late_window_sums(spark: SparkSession, base: str, buckets: int | None = None) -> DataFrame:
    """Each window's level sum at its firing, then a revised sum per allowed late reading."""
    fired = _window_firings(spark, base, DELAY, buckets)
    return fired.select("id", "window_start", "window_end", "revision", F.col("value_sum").cast("bigint").alias("vc_sum"))


LATE_WINDOW_SUMS_SQL = _CLASSES_CTE.format(delay=2) + _FIRINGS_SQL.format(columns="vc_sum")


def late_window_counts(spark: SparkSession, base: str, delay: int = 5,
                       buckets: int | None = None) -> DataFrame:
    """Each window's reading count with a 5 s delay, then a revised count per allowed late reading."""
    fired = _window_firings(spark, base, delay, buckets)
    return fired.select("id", "window_start", "window_end", "revision", "n")


LATE_WINDOW_COUNTS_SQL = _CLASSES_CTE.format(delay=5) + _FIRINGS_SQL.format(columns="n")


def switch_labels(spark: SparkSession, base: str, bucket_size: int = 3600,
                  rows_per_task: int | None = None) -> DataFrame:
    """Label each reading with the branch chosen by the latest control value at its time.

    ``"1"`` and ``"2"`` select their branch, any other value (or no control
    value yet) selects ``"other"``.
    """
    data = one_per_seq(sensor_readings(spark, base).select("seq", "id", "ts", "vc"))
    control = one_per_seq(read_table(spark, base, "control_feed").select("seq", "ts", "value"))
    labelled = asof.latest_control(data, control, "ts", "value", "_control", bucket_size, rows_per_task)
    branch = F.when(F.col("_control") == "1", "1").when(F.col("_control") == "2", "2").otherwise("other")
    return labelled.select("seq", "id", "ts", "vc", branch.alias("branch"))


SWITCH_LABELS_SQL = """
WITH d AS (SELECT DISTINCT seq, id, ts, vc FROM sensor_readings),
c AS (SELECT DISTINCT seq, ts, value FROM control_feed),
m AS (SELECT d.seq, d.id, d.ts, d.vc, arg_max(c.value, (c.ts, c.seq)) AS v
      FROM d LEFT JOIN c ON c.ts <= d.ts GROUP BY d.seq, d.id, d.ts, d.vc)
SELECT seq, id, ts, vc, CASE WHEN v = '1' THEN '1' WHEN v = '2' THEN '2' ELSE 'other' END AS branch FROM m
"""


def rising_level_alerts(spark: SparkSession, base: str, hold: int = 10, horizon: int | None = None,
                        buckets: int | None = None) -> DataFrame:
    """Alerts when a sensor's level has not fallen for ``hold`` seconds; the first reading also arms."""
    rows = one_per_seq(sensor_readings(spark, base).select("seq", "id", "ts", "vc"))
    return alerts.rising_alerts(rows, ["id"], "vc", "ts", hold, True, horizon, buckets)


def confirmed_rising_alerts(spark: SparkSession, base: str, hold: int = 10, horizon: int | None = None,
                            buckets: int | None = None) -> DataFrame:
    """As rising_level_alerts, but a sensor's first reading only sets the baseline level."""
    rows = one_per_seq(sensor_readings(spark, base).select("seq", "id", "ts", "vc"))
    return alerts.rising_alerts(rows, ["id"], "vc", "ts", hold, False, horizon, buckets)
