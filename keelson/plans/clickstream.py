"""Traffic metrics over the tracked behaviour log (``behavior_log``).

A page view is a row whose ``behavior`` is exactly ``"pv"`` (case and white
space matter). Rows sharing ``seq`` are one record; equal content under
different ``seq`` (a double tap) counts twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keelson.functions.timecols import tumbling_bounds, tumbling_start
from keelson.operators import scan
from keelson.sources.tables import one_per_seq, read_table

HOUR = 3600


def behavior_log(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "behavior_log")


def page_views(df: DataFrame, behavior: str = "pv") -> DataFrame:
    """Rows whose behaviour equals ``behavior`` exactly."""
    return df.where(F.col("behavior") == F.lit(behavior))


def timed_page_views(df: DataFrame) -> DataFrame:
    """Page views with an event time; views with a null ``ts`` are left out."""
    return page_views(df).where(F.col("ts").isNotNull())


def page_view_count(spark: SparkSession, base: str) -> DataFrame:
    """Total number of page-view records."""
    pv = one_per_seq(page_views(behavior_log(spark, base)).select("seq"))
    return pv.agg(F.count(F.lit(1)).alias("pv"))


PAGE_VIEW_COUNT_SQL = """
SELECT count(DISTINCT seq) AS pv FROM behavior_log WHERE behavior = 'pv'
"""


def unique_visitor_count(spark: SparkSession, base: str) -> DataFrame:
    """Number of distinct users with at least one page view."""
    pv = page_views(behavior_log(spark, base))
    return pv.agg(F.count_distinct("user_id").alias("uv"))


UNIQUE_VISITOR_COUNT_SQL = """
SELECT count(DISTINCT user_id) AS uv FROM behavior_log WHERE behavior = 'pv'
"""


def page_view_running(spark: SparkSession, base: str, buckets: int | None = None) -> DataFrame:
    """Running page-view total after each page view, in arrival (``seq``) order.

    A global running count: bucketed prefix scan, so no single task sees
    every row.
    """
    pv = page_views(behavior_log(spark, base)).select("seq", "user_id")
    out = scan.running_count(pv, [], ["seq"], out="pv", buckets=buckets)
    return out.select("seq", "user_id", "pv")


PAGE_VIEW_RUNNING_SQL = """
SELECT seq, user_id, row_number() OVER (ORDER BY seq) AS pv
FROM (SELECT DISTINCT seq, user_id FROM behavior_log WHERE behavior = 'pv')
"""


def first_visits(pv: DataFrame) -> DataFrame:
    """``seq`` of each user's first page view (an aggregate with a map-side partial step)."""
    return pv.groupBy("user_id").agg(F.min("seq").alias("seq")).select("seq", F.lit(True).alias("first_visit"))


def unique_visitor_running(spark: SparkSession, base: str, buckets: int | None = None) -> DataFrame:
    """Running distinct-visitor count after each page view, repeat visits included.

    A user's first visit is found per user, then joined back on ``seq``
    (unique per record) rather than on ``user_id``, so a heavy user does not
    skew the join. The count is then a running sum of first-visit flags.
    """
    pv = page_views(behavior_log(spark, base)).select("seq", "user_id")
    flagged = (pv.join(first_visits(pv), ["seq"], "left")
                 .withColumn("first_visit", F.coalesce(F.col("first_visit"), F.lit(False)))
                 .withColumn("_new", F.col("first_visit").cast("long")))
    out = scan.running_sum(flagged, [], ["seq"], "_new", "uv", buckets=buckets)
    return out.select("seq", "user_id", "uv", "first_visit")


UNIQUE_VISITOR_RUNNING_SQL = """
WITH pv AS (SELECT DISTINCT seq, user_id FROM behavior_log WHERE behavior = 'pv'),
flag AS (SELECT seq, user_id, seq = min(seq) OVER (PARTITION BY user_id) AS first_visit FROM pv)
SELECT seq, user_id, sum(CASE WHEN first_visit THEN 1 ELSE 0 END) OVER (ORDER BY seq) AS uv, first_visit
FROM flag
"""


def hourly_page_views(spark: SparkSession, base: str) -> DataFrame:
    """Page views per tumbling UTC hour of event time."""
    pv = one_per_seq(timed_page_views(behavior_log(spark, base)).select("seq", "ts"))
    hours = pv.groupBy(tumbling_start("ts", HOUR).alias("_start")).agg(F.count(F.lit(1)).alias("pv"))
    return hours.select(*tumbling_bounds("_start", HOUR), "pv")


HOURLY_PAGE_VIEWS_SQL = """
SELECT make_timestamp((ts - ts % 3600) * 1000000) AS window_start,
       make_timestamp((ts - ts % 3600 + 3600) * 1000000) AS window_end,
       count(*) AS pv
FROM (SELECT DISTINCT seq, ts FROM behavior_log WHERE behavior = 'pv' AND ts IS NOT NULL)
GROUP BY ALL
"""


def salted_hourly_page_views(spark: SparkSession, base: str, salts: int = 8) -> DataFrame:
    """Hourly page views in two explicit stages, so a hot hour is split first.

    Stage one counts records per (hour, salt), the salt being a stable hash of
    ``seq`` (copies of a record share it, so they collapse in stage one);
    stage two sums the partial counts per hour. Totals do not depend on how
    rows are assigned to salts.
    """
    pv = timed_page_views(behavior_log(spark, base)).select("seq", "ts")
    salted = pv.select(tumbling_start("ts", HOUR).alias("_start"), "seq",
                       F.pmod(F.xxhash64("seq"), F.lit(salts)).alias("_salt"))
    partial = salted.groupBy("_start", "_salt").agg(F.count_distinct("seq").alias("_part"))
    hours = partial.groupBy("_start").agg(F.sum("_part").alias("pv"))
    return hours.select(*tumbling_bounds("_start", HOUR), "pv")


SALTED_HOURLY_PAGE_VIEWS_SQL = HOURLY_PAGE_VIEWS_SQL


def hourly_unique_visitors(spark: SparkSession, base: str) -> DataFrame:
    """Distinct visitors per UTC hour of event time."""
    pv = timed_page_views(behavior_log(spark, base))
    hours = pv.groupBy(tumbling_start("ts", HOUR).alias("_start")).agg(F.count_distinct("user_id").alias("uv"))
    return hours.select(*tumbling_bounds("_start", HOUR), "uv")


HOURLY_UNIQUE_VISITORS_SQL = """
SELECT make_timestamp((ts - ts % 3600) * 1000000) AS window_start,
       make_timestamp((ts - ts % 3600 + 3600) * 1000000) AS window_end,
       count(DISTINCT user_id) AS uv
FROM behavior_log WHERE behavior = 'pv' AND ts IS NOT NULL
GROUP BY ALL
"""


def approx_hourly_unique_visitors(spark: SparkSession, base: str, relative_error: float = 0.01) -> DataFrame:
    """Estimated distinct visitors per hour with HyperLogLog++ sketches.

    Each task keeps a fixed-size sketch per hour, merged after the shuffle;
    memory does not grow with the number of users. The default relative
    standard deviation of 1% keeps estimates well within 5% of exact counts.
    """
    pv = timed_page_views(behavior_log(spark, base))
    hours = pv.groupBy(tumbling_start("ts", HOUR).alias("_start")).agg(
        F.approx_count_distinct("user_id", relative_error).alias("uv"))
    return hours.select(*tumbling_bounds("_start", HOUR), "uv")


def hourly_behavior_counts(spark: SparkSession, base: str) -> DataFrame:
    """Records per UTC hour and behaviour value, values exactly as given."""
    rows = one_per_seq(behavior_log(spark, base).where(F.col("ts").isNotNull()).select("seq", "ts", "behavior"))
    hours = rows.groupBy(tumbling_start("ts", HOUR).alias("_start"), "behavior").agg(F.count(F.lit(1)).alias("n"))
    return hours.select(*tumbling_bounds("_start", HOUR), "behavior", "n")


HOURLY_BEHAVIOR_COUNTS_SQL = """
SELECT make_timestamp((ts - ts % 3600) * 1000000) AS window_start,
       make_timestamp((ts - ts % 3600 + 3600) * 1000000) AS window_end,
       behavior, count(*) AS n
FROM (SELECT DISTINCT seq, ts, behavior FROM behavior_log WHERE ts IS NOT NULL)
GROUP BY ALL
"""


def hourly_top_items(spark: SparkSession, base: str, k: int = 3) -> DataFrame:
    """The ``k`` most viewed items per hour (ties to the smaller item id).

    Views are counted per (hour, item) with a partial aggregate; the ranking
    filter lets Spark insert a per-partition group limit before the shuffle
    on hour, so only ``k`` candidates per hour and partition move.
    """
    pv = one_per_seq(timed_page_views(behavior_log(spark, base)).select("seq", "ts", "item_id"))
    counts = pv.groupBy(tumbling_start("ts", HOUR).alias("_start"), "item_id").agg(F.count(F.lit(1)).alias("pv"))
    rank = F.row_number().over(Window.partitionBy("_start").orderBy(F.col("pv").desc(), F.col("item_id")))
    top = counts.withColumn("rank", rank).where(F.col("rank") <= k)
    return top.select(*tumbling_bounds("_start", HOUR), F.col("rank").cast("int"), "item_id", "pv")


HOURLY_TOP_ITEMS_SQL = """
SELECT make_timestamp(h * 1000000) AS window_start, make_timestamp((h + 3600) * 1000000) AS window_end,
       rank::INTEGER AS rank, item_id, pv
FROM (
  SELECT h, item_id, pv, row_number() OVER (PARTITION BY h ORDER BY pv DESC, item_id) AS rank
  FROM (SELECT ts - ts % 3600 AS h, item_id, count(*) AS pv
        FROM (SELECT DISTINCT seq, ts, item_id FROM behavior_log WHERE behavior = 'pv' AND ts IS NOT NULL)
        GROUP BY ALL))
WHERE rank <= 3
"""


def category_page_views(spark: SparkSession, base: str) -> DataFrame:
    """Page views and distinct viewers per item category (null is its own group)."""
    pv = one_per_seq(page_views(behavior_log(spark, base)).select("seq", "category_id", "user_id"))
    return pv.groupBy("category_id").agg(F.count(F.lit(1)).alias("pv"), F.count_distinct("user_id").alias("uv"))


CATEGORY_PAGE_VIEWS_SQL = """
SELECT category_id, count(*) AS pv, count(DISTINCT user_id) AS uv
FROM (SELECT DISTINCT seq, category_id, user_id FROM behavior_log WHERE behavior = 'pv')
GROUP BY ALL
"""
