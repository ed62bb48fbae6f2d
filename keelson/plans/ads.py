"""Ad-click metrics over ``ad_click_log``.

Province is kept exactly as given and a null province is a group of its own.
One (province, ad) pair may hold a large share of all clicks, so every job
here aggregates with a map-side partial step or a bucketed scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.functions.timecols import tumbling_bounds, tumbling_start
from keelson.operators import scan
from keelson.sources.tables import one_per_seq, read_table

HOUR = 3600


def ad_click_log(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "ad_click_log")


def ad_clicks_by_province(spark: SparkSession, base: str) -> DataFrame:
    """Click records per (province, ad)."""
    clicks = one_per_seq(ad_click_log(spark, base).select("seq", "province", "ad_id"))
    return clicks.groupBy("province", "ad_id").agg(F.count(F.lit(1)).alias("clicks"))


AD_CLICKS_BY_PROVINCE_SQL = """
SELECT province, ad_id, count(*) AS clicks
FROM (SELECT DISTINCT seq, province, ad_id FROM ad_click_log) GROUP BY ALL
"""


def ad_click_running(spark: SparkSession, base: str, buckets: int | None = None) -> DataFrame:
    """Running click count of each (province, ad) after every click, in arrival order."""
    clicks = ad_click_log(spark, base).select("seq", "province", "ad_id")
    out = scan.running_count(clicks, ["province", "ad_id"], ["seq"], out="clicks",
                             buckets=buckets)
    return out.select("seq", "province", "ad_id", "clicks")


AD_CLICK_RUNNING_SQL = """
SELECT seq, province, ad_id, row_number() OVER (PARTITION BY province, ad_id ORDER BY seq) AS clicks
FROM (SELECT DISTINCT seq, province, ad_id FROM ad_click_log)
"""


def ad_unique_clickers(spark: SparkSession, base: str) -> DataFrame:
    """Clicks, distinct clicking users and the busiest user's clicks per (province, ad).

    Counting per (province, ad, user) first turns all three measures into
    plain aggregates of that smaller table.
    """
    clicks = one_per_seq(ad_click_log(spark, base).select("seq", "province", "ad_id", "user_id"))
    per_user = clicks.groupBy("province", "ad_id", "user_id").agg(F.count(F.lit(1)).alias("_c"))
    return per_user.groupBy("province", "ad_id").agg(
        F.sum("_c").alias("clicks"), F.count(F.lit(1)).alias("users"), F.max("_c").alias("top_user_clicks"))


AD_UNIQUE_CLICKERS_SQL = """
SELECT province, ad_id, sum(c)::BIGINT AS clicks, count(*) AS users, max(c) AS top_user_clicks
FROM (SELECT province, ad_id, user_id, count(*) AS c
      FROM (SELECT DISTINCT seq, province, ad_id, user_id FROM ad_click_log) GROUP BY ALL)
GROUP BY ALL
"""


def hourly_ad_clicks(spark: SparkSession, base: str) -> DataFrame:
    """Click records per UTC hour of event time, province and ad."""
    clicks = one_per_seq(ad_click_log(spark, base).select("seq", "ts", "province", "ad_id"))
    hours = clicks.groupBy(tumbling_start("ts", HOUR).alias("_start"), "province", "ad_id").agg(
        F.count(F.lit(1)).alias("clicks"))
    return hours.select(*tumbling_bounds("_start", HOUR), "province", "ad_id", "clicks")


HOURLY_AD_CLICKS_SQL = """
SELECT make_timestamp((ts - ts % 3600) * 1000000) AS window_start,
       make_timestamp((ts - ts % 3600 + 3600) * 1000000) AS window_end,
       province, ad_id, count(*) AS clicks
FROM (SELECT DISTINCT seq, ts, province, ad_id FROM ad_click_log) GROUP BY ALL
"""


def ad_purchase_attribution(spark: SparkSession, base: str) -> DataFrame:
    """Clicks, purchases and buyers per (province, ad), each purchase credited to the buyer's last click before it.

    Clicks and purchases are put in one order per user, clicks first where times are equal,
    and the last click is carried along with the bucketed scan, so a user with very many
    clicks is spread over tasks and no click meets a purchase it isn't credited with.
    """
    def feed(name: str, is_click: bool) -> DataFrame:
        rows = read_table(spark, base, name)
        rows = rows if is_click else rows.where("behavior = 'buy' AND ts IS NOT NULL")
        click = F.struct("ts", "seq", "province", "ad_id") if is_click else \
            F.lit(None).cast("struct<ts:bigint,seq:bigint,province:string,ad_id:bigint>")
        return rows.select("user_id", "ts", "seq", F.lit(not is_click).alias("bought"), click.alias("click"))

    both = feed("ad_click_log", True).unionByName(feed("behavior_log", False))
    seen = scan.max_before(both, ["user_id"], ["ts", "bought", "seq"], "click", "last_click", unique=["bought", "seq"])
    credited = seen.withColumn("click", F.when(F.col("bought"), F.col("last_click")).otherwise(F.col("click")))
    return credited.where("click IS NOT NULL").groupBy("click.province", "click.ad_id").agg(
        F.count_if(~F.col("bought")).alias("clicks"), F.count_if("bought").alias("purchases"),
        F.count_distinct(F.when(F.col("bought"), F.col("user_id"))).alias("buyers"))


AD_PURCHASE_ATTRIBUTION_SQL = """
WITH clicks AS (SELECT DISTINCT ON (seq) * FROM ad_click_log),
buys AS (SELECT DISTINCT ON (seq) seq, user_id, ts FROM behavior_log WHERE behavior = 'buy' AND ts IS NOT NULL),
credited AS (SELECT b.seq, b.user_id, arg_max(c.seq, (c.ts, c.seq)) AS click
             FROM buys b JOIN clicks c ON c.user_id = b.user_id AND c.ts <= b.ts GROUP BY ALL)
SELECT province, ad_id, count(DISTINCT c.seq) AS clicks, count(b.seq) AS purchases, count(DISTINCT b.user_id) AS buyers
FROM clicks c LEFT JOIN credited b ON b.click = c.seq GROUP BY ALL
"""
