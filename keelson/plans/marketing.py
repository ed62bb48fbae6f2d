"""App-store marketing metrics over ``marketing_log`` (``ts`` in milliseconds).

Channel and behaviour are compared exactly ("Meadow" and "meadow" differ);
a null channel is a group of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.functions.timecols import MILLISECOND, tumbling_bounds, tumbling_start
from keelson.operators import scan
from keelson.sources.tables import one_per_seq, read_table

HOUR_MS = 3600 * 1000


def marketing_log(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "marketing_log")


def channel_behavior_counts(spark: SparkSession, base: str) -> DataFrame:
    """Records per (channel, behaviour)."""
    events = one_per_seq(marketing_log(spark, base).select("seq", "channel", "behavior"))
    return events.groupBy("channel", "behavior").agg(F.count(F.lit(1)).alias("n"))


CHANNEL_BEHAVIOR_COUNTS_SQL = """
SELECT channel, behavior, count(*) AS n
FROM (SELECT DISTINCT seq, channel, behavior FROM marketing_log) GROUP BY ALL
"""


def channel_behavior_running(spark: SparkSession, base: str, buckets: int | None = None) -> DataFrame:
    """Running count of each (channel, behaviour) after every event, in arrival order."""
    events = marketing_log(spark, base).select("seq", "channel", "behavior")
    out = scan.running_count(events, ["channel", "behavior"], ["seq"], out="n", buckets=buckets)
    return out.select("seq", "channel", "behavior", "n")


CHANNEL_BEHAVIOR_RUNNING_SQL = """
SELECT seq, channel, behavior, row_number() OVER (PARTITION BY channel, behavior ORDER BY seq) AS n
FROM (SELECT DISTINCT seq, channel, behavior FROM marketing_log)
"""


def hourly_channel_counts(spark: SparkSession, base: str) -> DataFrame:
    """Records and distinct users per UTC hour, channel and behaviour."""
    events = one_per_seq(marketing_log(spark, base).select("seq", "ts", "channel", "behavior", "user_id"))
    hours = events.groupBy(tumbling_start("ts", HOUR_MS).alias("_start"), "channel", "behavior").agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("user_id").alias("users"))
    return hours.select(*tumbling_bounds("_start", HOUR_MS, MILLISECOND), "channel", "behavior", "n", "users")


HOURLY_CHANNEL_COUNTS_SQL = """
SELECT make_timestamp((ts - ts % 3600000) * 1000) AS window_start,
       make_timestamp((ts - ts % 3600000 + 3600000) * 1000) AS window_end,
       channel, behavior, count(*) AS n, count(DISTINCT user_id) AS users
FROM (SELECT DISTINCT seq, ts, channel, behavior, user_id FROM marketing_log) GROUP BY ALL
"""
