"""Warnings from the shop's streams: users who click one ad too often, and orders that nobody pays.

Records arrive in ``seq`` order, copies aside. What has to be remembered is appended batch by
batch in key order, so a batch reads back only the stretch of keys that it touches.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.functions import jsonfields as js
from keelson.functions.timecols import SECOND, utc_date_of_epoch
from keelson.operators import scan
from keelson.plans import warehouse as wh
from keelson.session import job_folder
from keelson.streaming.runner import run_available, table_stream
from keelson.streaming.state import BatchState

CLICKED = ["user_id", "ad_id", "day"]
PAY_WITHIN = 15 * 60 * 1_000_000  # microseconds


def _schema(spark: SparkSession, columns: str):
    return spark.createDataFrame([], columns).schema


# ---------------------------------------------------------------- clicks

def run_click_floods(clicks: DataFrame, folder: str, limit: int = 20) -> DataFrame:
    """Users who click one ad more than ``limit`` times a day: ``user_id, ad_id, day, flagged_seq, excess``.

    Every batch writes three outputs: ``valid`` clicks, for the ad counts, ``excess`` clicks, and
    ``warnings``, one for each user, ad and day as soon as the limit is passed. A click counts for
    the UTC day of its ``ts`` however late it arrives.
    """
    spark = clicks.sparkSession
    store = BatchState(spark, folder)
    counts = _schema(spark, "user_id long, ad_id long, day date, before long")

    def run(batch: DataFrame, batch_id: int) -> None:
        dated = batch.withColumn("day", utc_date_of_epoch("ts", SECOND)).persist()
        days = [row.day for row in dated.select("day").distinct().collect()]  # a few at a time
        earlier = store.load_before("counts", batch_id, counts).where(F.col("day").isin(days)).groupBy(*CLICKED).agg(
            F.sum("before").alias("before"))
        numbered = scan.running_count(dated, CLICKED, ["seq"]).join(earlier, CLICKED, "left").withColumn(
            "n", F.col("n") + F.coalesce("before", F.lit(0))).drop("before").persist()
        store.save("valid", batch_id, numbered.where(F.col("n") <= limit).drop("n"))
        store.save("excess", batch_id, numbered.where(F.col("n") > limit).drop("n"))
        store.save("warnings", batch_id, numbered.where(F.col("n") == limit + 1).select(*CLICKED, "seq"))
        store.save("counts", batch_id, dated.groupBy(*CLICKED).agg(F.count("*").alias("before")).sort("day"))
        numbered.unpersist()
        dated.unpersist()

    run_available(clicks.dropDuplicates(["seq"]).writeStream.foreachBatch(run), os.path.join(folder, "checkpoint"))
    excess = store.outputs("excess", _schema(spark, "user_id long, ad_id long, day date, seq long"))
    return excess.groupBy(*CLICKED).agg(F.min("seq").alias("flagged_seq"), F.count("*").alias("excess"))


def stream_click_floods(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """Users who click one ad more than 20 times a day, on the click feed read as a stream."""
    return run_click_floods(table_stream(spark, base, "ad_click_log"), folder or job_folder(spark, "stream_click_floods", base))


# ---------------------------------------------------------------- orders

def order_events(parsed: DataFrame) -> DataFrame:
    """``kind`` (open, delete or pay), ``order_id``, ``seq``, ``at`` in microseconds, and what the order says."""
    v = F.col("v")
    deleted = F.lower(js.field_text(v, "$.type")).eqNullSafe("delete")
    table, row_id = js.field_text(v, "$.table"), F.try_variant_get(v, "$.data.id", "bigint")
    kind = (F.when((table == "order_info") & deleted, "delete")
            .when((table == "order_info") & (F.lower(js.field_text(v, "$.type")) == "insert"), "open")
            .when((table == "payment_info") & ~deleted, "pay"))
    order = F.when(table == "order_info", row_id).otherwise(F.try_variant_get(v, "$.data.order_id", "bigint"))
    return parsed.where(F.col("is_object") & row_id.isNotNull()).select(
        kind.alias("kind"), order.alias("order_id"), "seq", F.unix_micros("received_at").alias("at"),
        F.try_variant_get(v, "$.data.user_id", "bigint").alias("user_id"),
        F.try_variant_get(v, "$.data.total_amount", "decimal(18,2)").alias("total_amount")).where(
        "kind IS NOT NULL AND order_id IS NOT NULL")


def run_unpaid_orders(changes: DataFrame, folder: str, within: int = PAY_WITHIN) -> DataFrame:
    """Orders that were neither paid nor deleted ``within`` so many microseconds, with a payment that came later.

    An order opens with its first insert. It is decided once the latest record of any kind has
    reached its due time; what was received before then has arrived by then. Alerts are written
    once, by the batch that decides; the payment is looked up when the result is read.
    Payloads that are not JSON objects go to a quarantine.
    """
    spark = changes.sparkSession
    store = BatchState(spark, folder)
    opening = "seq: long, at: long, user_id: long, total_amount: decimal(18,2)"
    orders = _schema(spark, f"order_id long, opened struct<{opening}>, paid struct<seq: long, at: long>, ended struct<seq: long, at: long>")
    waiting = _schema(spark, f"order_id long, opened struct<{opening}>")
    clocks = _schema(spark, "clock long")

    def known(batch_id: int, ids: DataFrame) -> DataFrame:
        """What batches before ``batch_id`` found out about the orders between the smallest and largest of ``ids``."""
        span = ids.agg(F.min("order_id").alias("low"), F.max("order_id").alias("high")).first()
        return store.load_before("orders", batch_id, orders).where(F.col("order_id").between(span["low"], span["high"]))

    def merged(rows: DataFrame) -> DataFrame:
        return rows.groupBy("order_id").agg(*(F.min(name).alias(name) for name in ("opened", "paid", "ended")))

    def first(kind: str, *columns: str) -> Column:
        return F.min(F.when(F.col("kind") == kind, F.struct(*columns)))

    def run(batch: DataFrame, batch_id: int) -> None:
        parsed = wh.parse_payloads(batch).persist()
        store.save("quarantine", batch_id, parsed.where(~F.col("is_object")).select("seq", "value"))
        events = order_events(parsed).persist()
        found = events.groupBy("order_id").agg(first("open", "seq", "at", "user_id", "total_amount").alias("opened"),
                                               first("pay", "seq", "at").alias("paid")).withColumn("ended", F.lit(None).cast(orders["ended"].dataType))
        so_far = merged(known(batch_id, events).unionByName(found)).persist()
        ended = events.where("kind = 'delete'").join(so_far.select("order_id", "opened"), "order_id").where("seq > opened.seq").groupBy(
            "order_id").agg(F.min(F.struct("seq", "at")).alias("ended"))
        # Of an order that was open before, the later insert is not news.
        news = merged(found.unionByName(ended, allowMissingColumns=True)).join(
            so_far.select("order_id", F.col("opened").alias("_first")), "order_id").withColumn(
            "opened", F.when(F.col("opened.seq") == F.col("_first.seq"), F.col("opened"))).drop("_first")
        store.save("orders", batch_id, news.sort("order_id"))

        latest = store.load("clock", batch_id, clocks).unionByName(parsed.select(F.unix_micros("received_at").alias("clock")))
        store.replace("clock", batch_id, latest.agg(F.max("clock").alias("clock")))
        clock = store.load("clock", batch_id + 1, clocks).first()["clock"]
        opened = store.load_before("orders", batch_id + 1, _schema(spark, "order_id long, opened struct<" + opening + ">, batch_id int")).where(
            (F.col("batch_id") == batch_id) & F.col("opened").isNotNull()).drop("batch_id")
        undecided = store.load("waiting", batch_id, waiting).unionByName(opened).persist()
        is_due = F.col("opened.at") + within <= F.lit(clock)
        store.replace("waiting", batch_id, undecided.where(~is_due))
        due = undecided.where(is_due)
        state = merged(known(batch_id + 1, due)).select("order_id", F.least("paid.at", "ended.at").alias("settled"))
        store.save("alerts", batch_id, due.join(state, "order_id").where(
            F.col("settled").isNull() | (F.col("settled") >= F.col("opened.at") + within)).select("order_id", "opened"))
        for frame in (undecided, so_far, events, parsed):
            frame.unpersist()

    records = changes.select("seq", "received_at", "value").dropDuplicates(["seq"])
    run_available(records.writeStream.foreachBatch(run), os.path.join(folder, "checkpoint"))
    payments = store.outputs("orders", orders).where("paid IS NOT NULL").groupBy("order_id").agg(F.min("paid")["at"].alias("paid"))
    return store.outputs("alerts", waiting).join(payments, "order_id", "left").select(
        "order_id", "opened.user_id", "opened.total_amount", F.timestamp_micros("opened.at").alias("opened_at"),
        F.timestamp_micros(F.col("opened.at") + within).alias("due_at"), F.timestamp_micros("paid").alias("paid_at"))


def stream_unpaid_orders(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """Orders not paid within 15 minutes, on the change feed read as a stream."""
    return run_unpaid_orders(table_stream(spark, base, "change_log_raw"), folder or job_folder(spark, "stream_unpaid_orders", base))


CLICK_FLOODS_SQL = """
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY user_id, ad_id, day ORDER BY seq) AS n
    FROM (SELECT DISTINCT seq, user_id, ad_id, make_timestamp(ts * 1000000)::DATE AS day FROM ad_click_log))
SELECT user_id, ad_id, day, min(seq) AS flagged_seq, count(*) AS excess FROM numbered WHERE n > 20 GROUP BY ALL
"""

UNPAID_ORDERS_SQL = """
WITH changes AS (
    SELECT seq, received_at, json_extract_string(value, '$.table') AS source, json_extract(value, '$.data') AS d,
           lower(coalesce(json_extract_string(value, '$.type'), '')) AS type
    FROM (SELECT DISTINCT seq, received_at, value FROM change_log_raw WHERE json_valid(value) AND json_type(value) = 'OBJECT')
    WHERE json_extract_string(value, '$.data.id') IS NOT NULL),
orders AS (
    SELECT (d->>'id')::BIGINT AS order_id, min(seq) AS seq, arg_min(d, seq) AS d, arg_min(received_at, seq) AS opened_at
    FROM changes WHERE source = 'order_info' AND type = 'insert' GROUP BY ALL),
payments AS (
    SELECT (d->>'order_id')::BIGINT AS order_id, arg_min(received_at, seq) AS paid_at
    FROM changes WHERE source = 'payment_info' AND type <> 'delete' GROUP BY ALL)
SELECT o.order_id, (o.d->>'user_id')::BIGINT AS user_id, (o.d->>'total_amount')::DECIMAL(18, 2) AS total_amount,
       opened_at, opened_at + INTERVAL 15 MINUTE AS due_at, paid_at
FROM orders o LEFT JOIN payments p ON p.order_id = o.order_id
WHERE opened_at + INTERVAL 15 MINUTE <= (SELECT max(received_at) FROM change_log_raw)
  AND (paid_at IS NULL OR paid_at >= opened_at + INTERVAL 15 MINUTE)
  AND NOT EXISTS (SELECT 1 FROM changes c WHERE source = 'order_info' AND type = 'delete' AND (c.d->>'id')::BIGINT = o.order_id
                  AND c.seq > o.seq AND c.received_at < opened_at + INTERVAL 15 MINUTE)
"""
