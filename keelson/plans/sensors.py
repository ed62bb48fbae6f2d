"""Water-level sensor jobs over ``sensor_readings`` (``ts`` in seconds, ``vc`` the level).

Per-sensor running values follow arrival order (``seq``) and use the
bucketed scan, so a sensor with a huge history is still split across tasks.
Window jobs count every reading, whatever its arrival order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keelson.functions.timecols import sliding_window, to_timestamp, tumbling_bounds, tumbling_start
from keelson.operators import scan
from keelson.sources.tables import one_per_seq, read_table


def sensor_readings(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "sensor_readings")


def leveled(df: DataFrame) -> DataFrame:
    """Readings that carry a level."""
    return df.where(F.col("vc").isNotNull())


def running_level_sum(spark: SparkSession, base: str, buckets: int | None = None) -> DataFrame:
    """Each sensor's cumulative level sum after every reading, in arrival order."""
    rows = leveled(sensor_readings(spark, base)).select("seq", "id", "vc")
    out = scan.running_sum(rows, ["id"], ["seq"], "vc", "vc_sum", buckets=buckets)
    return out.select("seq", "id", "vc", F.col("vc_sum").cast("bigint"))


RUNNING_LEVEL_SUM_SQL = """
SELECT seq, id, vc, sum(vc) OVER (PARTITION BY id ORDER BY seq)::BIGINT AS vc_sum
FROM (SELECT DISTINCT seq, id, vc FROM sensor_readings WHERE vc IS NOT NULL)
"""


def running_level_avg(spark: SparkSession, base: str, buckets: int | None = None) -> DataFrame:
    """Each sensor's cumulative mean level after every reading, as a double."""
    rows = leveled(sensor_readings(spark, base)).select("seq", "id", "vc")
    out = scan.running_sum(rows, ["id"], ["seq"], "vc", "_sum", count_out="_n", buckets=buckets)
    return out.select("seq", "id", "vc", (F.col("_sum") / F.col("_n")).cast("double").alias("avg_vc"))


RUNNING_LEVEL_AVG_SQL = """
SELECT seq, id, vc, avg(vc) OVER (PARTITION BY id ORDER BY seq)::DOUBLE AS avg_vc
FROM (SELECT DISTINCT seq, id, vc FROM sensor_readings WHERE vc IS NOT NULL)
"""


def rolling_level_record(spark: SparkSession, base: str, buckets: int | None = None) -> DataFrame:
    """After every reading, the sensor's first record with its level replaced by the running sum.

    The first record's ``ts`` is carried into later buckets as the minimum
    ``(seq, ts)`` pair of earlier buckets, next to the running sum.
    """
    rows = leveled(sensor_readings(spark, base)).select("seq", "id", "ts", "vc")
    lay = scan.layout(rows, ["id"], ["seq"], buckets=buckets)
    summary = lay.rows.groupBy(scan.KEY, scan.BUCKET).agg(
        F.sum("vc").alias("_psum"), F.min(F.struct("seq", "ts")).alias("_pfirst"))
    carried = scan.carry_in(summary, {"_csum": ("sum", "_psum"), "_cfirst": ("min", "_pfirst")}, True)
    joined = scan.attach(lay, carried.drop("_psum", "_pfirst"))
    first_ts = F.coalesce(F.col("_cfirst.ts"), F.first("ts").over(lay.within()))
    vc_sum = F.coalesce(F.col("_csum"), F.lit(0)) + F.sum("vc").over(lay.running())
    return joined.select("seq", "id", first_ts.alias("ts"), vc_sum.cast("bigint").alias("vc"))


ROLLING_LEVEL_RECORD_SQL = """
SELECT seq, id, first_value(ts) OVER (PARTITION BY id ORDER BY seq) AS ts,
       sum(vc) OVER (PARTITION BY id ORDER BY seq)::BIGINT AS vc
FROM (SELECT DISTINCT seq, id, ts, vc FROM sensor_readings WHERE vc IS NOT NULL)
"""


def level_jump_alerts(spark: SparkSession, base: str, min_rise: int = 10,
                      buckets: int | None = None) -> DataFrame:
    """Readings whose level rose by at least ``min_rise`` over the sensor's previous reading."""
    rows = leveled(sensor_readings(spark, base)).select("seq", "id", "ts", "vc")
    out = scan.previous_value(rows, ["id"], ["seq"], "vc", "prev_vc", buckets=buckets)
    rise = F.col("vc") - F.col("prev_vc")
    return (out.where(rise >= min_rise)
               .select("seq", "id", "ts", "prev_vc", "vc", rise.cast("int").alias("rise")))


LEVEL_JUMP_ALERTS_SQL = """
SELECT seq, id, ts, prev_vc, vc, (vc - prev_vc)::INTEGER AS rise FROM (
  SELECT seq, id, ts, vc, lag(vc) OVER (PARTITION BY id ORDER BY seq) AS prev_vc
  FROM (SELECT DISTINCT seq, id, ts, vc FROM sensor_readings WHERE vc IS NOT NULL))
WHERE vc - prev_vc >= 10
"""


def top_levels_running(spark: SparkSession, base: str, k: int = 3,
                       buckets: int | None = None) -> DataFrame:
    """Each sensor's ``k`` highest levels so far after every reading, largest first."""
    rows = leveled(sensor_readings(spark, base)).select("seq", "id", "vc")
    out = scan.running_top(rows, ["id"], ["seq"], "vc", "top", k=k, buckets=buckets)
    return out.select("seq", "id", "vc", "top")


TOP_LEVELS_RUNNING_SQL = """
SELECT seq, id, vc,
       list_slice(list_sort(list(vc) OVER (PARTITION BY id ORDER BY seq), 'DESC'), 1, 3) AS top
FROM (SELECT DISTINCT seq, id, vc FROM sensor_readings WHERE vc IS NOT NULL)
"""


def top_levels_final(spark: SparkSession, base: str, k: int = 3) -> DataFrame:
    """Each sensor's ``k`` highest levels over the whole input, largest first, duplicates kept.

    The rank filter becomes a per-partition group limit ahead of the shuffle,
    so at most ``k`` readings per sensor and partition are exchanged and the
    final list never holds more than ``k`` values.
    """
    rows = one_per_seq(leveled(sensor_readings(spark, base)).select("seq", "id", "vc"))
    rank = F.row_number().over(Window.partitionBy("id").orderBy(F.col("vc").desc(), F.col("seq")))
    top = rows.withColumn("_rank", rank).where(F.col("_rank") <= k)
    return top.groupBy("id").agg(F.sort_array(F.collect_list("vc"), asc=False).alias("top"))


TOP_LEVELS_FINAL_SQL = """
SELECT id, list(vc ORDER BY vc DESC) AS top FROM (
  SELECT id, vc, row_number() OVER (PARTITION BY id ORDER BY vc DESC, seq) AS r
  FROM (SELECT DISTINCT seq, id, vc FROM sensor_readings WHERE vc IS NOT NULL))
WHERE r <= 3 GROUP BY id
"""


def first_level_occurrences(spark: SparkSession, base: str) -> DataFrame:
    """The first reading (smallest ``seq``) of each level value per sensor."""
    rows = leveled(sensor_readings(spark, base))
    first = rows.groupBy("id", "vc").agg(F.min(F.struct("seq", "ts")).alias("_first"))
    return first.select("id", "vc", "_first.seq", "_first.ts")


FIRST_LEVEL_OCCURRENCES_SQL = """
SELECT id, vc, min(seq) AS seq, arg_min(ts, seq) AS ts
FROM sensor_readings WHERE vc IS NOT NULL GROUP BY id, vc
"""


def level_threshold_split(spark: SparkSession, base: str, limit: int = 30) -> DataFrame:
    """Route readings: ``high`` (level above ``limit``) keeps the whole row, ``low`` keeps sensor and level."""
    rows = one_per_seq(sensor_readings(spark, base))
    high = F.coalesce(F.col("vc") > limit, F.lit(False))
    return rows.select("seq", F.when(high, "high").otherwise("low").alias("route"), "id",
                       F.when(high, F.col("ts")).alias("ts"), "vc")


def write_level_split(split: DataFrame, high_path: str, low_path: str, mode: str = "errorifexists") -> None:
    """Write high rows (whole) and low rows (sensor and level) to two outputs."""
    from keelson.sources.files import write_routes
    write_routes(split.withColumn("ts", F.when(F.col("route") == "high", F.col("ts"))),
                 "route", {"high": high_path}, mode)
    write_routes(split.select("seq", "route", "id", "vc"), "route", {"low": low_path}, mode)


LEVEL_THRESHOLD_SPLIT_SQL = """
SELECT seq, CASE WHEN vc > 30 THEN 'high' ELSE 'low' END AS route, id,
       CASE WHEN vc > 30 THEN ts END AS ts, vc
FROM (SELECT DISTINCT * FROM sensor_readings)
"""


def tumbling_level_sum(spark: SparkSession, base: str, size: int = 5) -> DataFrame:
    """Per sensor and ``size``-second window: level sum, reading count and first-arriving ``ts``."""
    rows = one_per_seq(sensor_readings(spark, base))
    windows = rows.groupBy("id", tumbling_start("ts", size).alias("_start")).agg(
        F.min(F.struct("seq", "ts")).alias("_first"), F.sum("vc").alias("vc"), F.count(F.lit(1)).alias("readings"))
    return windows.select("id", *tumbling_bounds("_start", size), F.col("_first.ts").alias("ts"),
                          F.col("vc").cast("bigint"), "readings")


TUMBLING_LEVEL_SUM_SQL = """
SELECT id, make_timestamp((ts - ts % 5) * 1000000) AS window_start,
       make_timestamp((ts - ts % 5 + 5) * 1000000) AS window_end,
       arg_min(ts, seq) AS ts, sum(vc)::BIGINT AS vc, count(*) AS readings
FROM (SELECT DISTINCT * FROM sensor_readings) GROUP BY id, ts - ts % 5
"""


def sliding_counts(df: DataFrame, size: int, slide: int) -> DataFrame:
    """Readings per sensor and epoch-aligned sliding window (``size`` and ``slide`` in seconds)."""
    rows = one_per_seq(df.select("seq", "id", "ts"))
    win = sliding_window("ts", f"{size} seconds", f"{slide} seconds").alias("_w")
    counts = rows.groupBy("id", win).agg(F.count(F.lit(1)).alias("n"))
    return counts.select("id", F.col("_w.start").alias("window_start"), F.col("_w.end").alias("window_end"), "n")


def sliding_reading_counts(spark: SparkSession, base: str) -> DataFrame:
    """Readings per sensor in 5-second windows sliding by 5 seconds."""
    return sliding_counts(sensor_readings(spark, base), 5, 5)


SLIDING_READING_COUNTS_SQL = """
SELECT id, make_timestamp((ts - ts % 5) * 1000000) AS window_start,
       make_timestamp((ts - ts % 5 + 5) * 1000000) AS window_end, count(*) AS n
FROM (SELECT DISTINCT seq, id, ts FROM sensor_readings) GROUP BY ALL
"""


def fine_sliding_reading_counts(spark: SparkSession, base: str) -> DataFrame:
    """Readings per sensor in 2-second windows sliding by 1 second."""
    return sliding_counts(sensor_readings(spark, base), 2, 1)


FINE_SLIDING_READING_COUNTS_SQL = """
SELECT id, make_timestamp(s * 1000000) AS window_start, make_timestamp((s + 2) * 1000000) AS window_end,
       count(*) AS n
FROM (SELECT DISTINCT seq, id, ts FROM sensor_readings), (VALUES (0), (1)) AS k(k),
     LATERAL (SELECT ts - k AS s)
GROUP BY id, s
"""


def window_first_readings(spark: SparkSession, base: str, size: int = 10) -> DataFrame:
    """Per sensor and window: reading count and the first-arriving reading."""
    rows = one_per_seq(sensor_readings(spark, base))
    windows = rows.groupBy("id", tumbling_start("ts", size).alias("_start")).agg(
        F.count(F.lit(1)).alias("n"), F.min(F.struct("seq", "ts", "vc")).alias("_first"))
    return windows.select("id", *tumbling_bounds("_start", size), "n",
                          F.col("_first.seq").alias("first_seq"), F.col("_first.ts").alias("first_ts"),
                          F.col("_first.vc").alias("first_vc"))


WINDOW_FIRST_READINGS_SQL = """
SELECT id, make_timestamp((ts - ts % 10) * 1000000) AS window_start,
       make_timestamp((ts - ts % 10 + 10) * 1000000) AS window_end, count(*) AS n,
       min(seq) AS first_seq, arg_min(ts, seq) AS first_ts, arg_min_null(vc, seq) AS first_vc
FROM (SELECT DISTINCT * FROM sensor_readings) GROUP BY id, ts - ts % 10
"""


def reading_heartbeats(spark: SparkSession, base: str, every: int = 1, tail: int = 10,
                       chunk: int = 3600) -> DataFrame:
    """A tick every ``every`` seconds per sensor, from its first reading until ``tail`` s after its last.

    Every reading starts ticks at ``ts + every, ts + 2*every, ...`` up to the
    sensor's largest ``ts + tail``; equal ticks merge. A sensor's span is cut
    into ``chunk``-second pieces that are spread over tasks before the ticks
    are generated, so a long-lived sensor does not expand in one task.
    """
    rows = sensor_readings(spark, base).select("id", "ts")
    per_reading = rows.select("id", (F.col("ts") + every).alias("_from"), "ts")
    starts = per_reading.groupBy("id").agg(F.min("_from").alias("_from"), (F.max("ts") + tail).alias("_until"))
    if every != 1:
        # Chains started at different phases interleave; keep one chain per distinct phase.
        phases = per_reading.groupBy("id", F.pmod("_from", F.lit(every)).alias("_phase")).agg(
            F.min("_from").alias("_from"))
        starts = phases.join(starts.drop("_from"), ["id"])
    return ticks(starts, every, chunk)


def ticks(spans: DataFrame, every: int = 1, chunk: int = 3600) -> DataFrame:
    """A row for every tick of the spans (``id``, ``_from``, ``_until`` in seconds, both included)."""
    chunk = max(every, chunk // every * every)  # whole steps, so that pieces continue each other
    pieces = spans.select("id", "_until", F.explode(F.sequence("_from", "_until", F.lit(chunk))).alias("_piece"))
    pieces = pieces.repartition("id", "_piece")
    last = F.least(F.col("_piece") + (chunk - 1), F.col("_until"))
    found = pieces.select("id", F.explode(F.sequence("_piece", last, F.lit(every))).alias("_tick"))
    return found.select("id", to_timestamp("_tick").alias("tick_at"))


READING_HEARTBEATS_SQL = """
SELECT id, make_timestamp(t * 1000000) AS tick_at
FROM (SELECT id, min(ts) + 1 AS lo, max(ts) + 10 AS hi FROM sensor_readings GROUP BY id),
     LATERAL (SELECT unnest(range(lo, hi + 1)) AS t)
"""
