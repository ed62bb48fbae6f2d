"""Visits, runs of a device's app activity without a long pause, and how many new devices come back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keelson.functions import jsonfields as js
from keelson.functions.timecols import MILLISECOND, to_timestamp, utc_date_of_epoch
from keelson.operators import scan
from keelson.plans.warehouse import is_string_one, parsed_app_logs

PAUSE_MS = 30 * 60 * 1000


def visits(activity: DataFrame, pause: int = PAUSE_MS) -> DataFrame:
    """Visits of every ``mid`` in ``activity`` (``mid``, ``ts`` in milliseconds, ``seq``, ``page``).

    A record more than ``pause`` after the one before it, in (``ts``, ``seq``) order, starts a new
    visit. Records are laid out by device and time range, and each piece finds its own
    visits. Visits that continue in the next piece are then joined, so a device that never
    rests is worked on by many tasks and only its visits meet in one.
    """
    laid = scan.layout(activity, ["mid"], ["ts", "seq"])
    starts = F.coalesce(F.col("ts") - F.lag("ts").over(laid.within()) > pause, F.lit(False)).cast("int")
    numbered = laid.rows.withColumn("_starts", starts).withColumn("_visit", F.sum("_starts").over(laid.running()))
    page = F.when(F.col("page").isNotNull(), F.struct("ts", "seq", "page"))
    pieces = numbered.groupBy(scan.KEY, scan.BUCKET, "_visit").agg(
        F.first("mid").alias("mid"), F.min("ts").alias("start"), F.max("ts").alias("end"), F.count("*").alias("records"),
        F.count("page").alias("pages"), F.min(page).alias("entry"), F.max(page).alias("exit"))

    by_time = Window.partitionBy("mid").orderBy("start", "end")
    starts = F.coalesce(F.col("start") - F.lag("end").over(by_time) > pause, F.lit(False)).cast("int")
    joined = pieces.withColumn("_starts", starts).withColumn("_visit", F.sum("_starts").over(by_time))
    return joined.groupBy("mid", "_visit").agg(
        F.min("start").alias("start"), F.max("end").alias("end"), F.sum("records").alias("records"),
        F.sum("pages").alias("pages"), F.min("entry")["page"].alias("entry_page"),
        F.max("exit")["page"].alias("exit_page")).drop("_visit")


def visit_sessions(spark: SparkSession, base: str) -> DataFrame:
    """Each device's visits with their length, number of records and pages, entry page and exit page."""
    v = F.col("v")
    activity = parsed_app_logs(spark, base).where("is_object").select(
        "seq", js.field_text(v, "$.common.mid").alias("mid"), js.epoch_field(v, "$.ts").alias("ts"),
        js.field_text(v, "$.page.page_id").alias("page")).where("mid IS NOT NULL AND ts IS NOT NULL")
    return visits(activity).select(
        "mid", to_timestamp("start", MILLISECOND).alias("visit_start"), to_timestamp("end", MILLISECOND).alias("visit_end"),
        "records", "pages", "entry_page", "exit_page")


def retention(activity: DataFrame) -> DataFrame:
    """How many devices of each first day are active how many days later, and their share.

    ``activity`` has ``seq``, ``mid``, ``day`` (null if unknown) and ``flagged``, true for records that
    call the device new; the first of these sets a device's first day. Records shrink to one
    row per device and day where they are read, so a busy device is no heavier than others.
    """
    days = activity.groupBy("mid", "day").agg(F.min(F.when(F.col("flagged"), F.struct("seq", "day"))).alias("_first"))
    first = F.min("_first").over(Window.partitionBy("mid"))["day"]
    back = days.withColumn("first_date", first).where("day >= first_date")
    counts = back.groupBy("first_date", F.date_diff("day", "first_date").alias("days_after")).agg(F.count("*").alias("devices"))
    new = F.max(F.when(F.col("days_after") == 0, F.col("devices"))).over(Window.partitionBy("first_date"))
    return counts.withColumn("share", F.col("devices") / new)


def device_retention(spark: SparkSession, base: str) -> DataFrame:
    """Share of each day's new devices that come back on every later day."""
    v = F.col("v")
    return retention(parsed_app_logs(spark, base).where("is_object").select(
        "seq", js.field_text(v, "$.common.mid").alias("mid"), utc_date_of_epoch(js.epoch_field(v, "$.ts")).alias("day"),
        is_string_one(v, "$.common.is_new").alias("flagged")).where("mid IS NOT NULL"))


VISIT_SESSIONS_SQL = """
WITH logs AS (
    SELECT DISTINCT seq, value FROM app_log_raw WHERE json_valid(value) AND json_type(value) = 'OBJECT'),
activity AS (
    SELECT seq, json_extract_string(value, '$.common.mid') AS mid, floor(json_extract(value, '$.ts')::DOUBLE)::BIGINT AS ts,
           json_extract_string(value, '$.page.page_id') AS page
    FROM logs WHERE json_type(value, '$.ts') IN ('BIGINT', 'UBIGINT', 'DOUBLE')),
numbered AS (
    SELECT *, sum(starts) OVER (PARTITION BY mid ORDER BY ts, seq) AS visit FROM (
        SELECT *, coalesce(ts - lag(ts) OVER (PARTITION BY mid ORDER BY ts, seq) > 1800000, false)::INT AS starts
        FROM activity WHERE mid IS NOT NULL))
SELECT mid, make_timestamp(min(ts) * 1000) AS visit_start, make_timestamp(max(ts) * 1000) AS visit_end,
       count(*) AS records, count(page) AS pages,
       arg_min(page, (ts, seq)) FILTER (WHERE page IS NOT NULL) AS entry_page,
       arg_max(page, (ts, seq)) FILTER (WHERE page IS NOT NULL) AS exit_page
FROM numbered GROUP BY mid, visit
"""

DEVICE_RETENTION_SQL = """
WITH logs AS (
    SELECT DISTINCT seq, value FROM app_log_raw WHERE json_valid(value) AND json_type(value) = 'OBJECT'),
activity AS (
    SELECT seq, json_extract_string(value, '$.common.mid') AS mid,
           CASE WHEN json_type(value, '$.ts') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                THEN make_timestamp(floor(json_extract(value, '$.ts')::DOUBLE)::BIGINT * 1000)::DATE END AS day,
           json_type(value, '$.common.is_new') = 'VARCHAR' AND json_extract_string(value, '$.common.is_new') = '1' AS flagged
    FROM logs),
firsts AS (SELECT mid, arg_min_null(day, seq) AS first_date FROM activity WHERE flagged AND mid IS NOT NULL GROUP BY mid),
counts AS (
    SELECT first_date, day - first_date AS days_after, count(DISTINCT mid) AS devices
    FROM activity JOIN firsts USING (mid) WHERE day >= first_date GROUP BY ALL)
SELECT first_date, days_after::INT AS days_after, c.devices, c.devices / n.devices AS share
FROM counts c JOIN (SELECT first_date, devices FROM counts WHERE days_after = 0) n USING (first_date)
"""
