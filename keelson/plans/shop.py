"""The shop's tables, rebuilt from its change records, and what is reported from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.functions import jsonfields as js
from keelson.operators import scan
from keelson.plans.warehouse import parse_payloads
from keelson.session import cut_lineage
from keelson.sources.tables import one_per_seq, read_table


class ShopTables:
    """Rows of all shop tables that are left after every change.

    Per table and id, changes apply in ``seq`` order: a delete, in any case, removes the row,
    any other change replaces the whole row. The last change therefore decides, which a
    partial aggregate finds, and the rows are written once for all reports on them. Changes
    whose data is no object with an ``id`` don't count.
    """

    def __init__(self, changes: DataFrame):
        """``changes`` has ``seq`` and ``value``."""
        v = F.col("v")
        rows = parse_payloads(changes).where("is_object").select(
            "seq", js.field_text(v, "$.table").alias("source"), js.field_text(v, "$.type").alias("type"),
            F.try_variant_get(v, "$.data.id", "bigint").alias("id"), js.field_json(v, "$.data").alias("data"))
        last = rows.where("id IS NOT NULL").groupBy("source", "id").agg(
            F.max_by(F.struct(F.lower("type").eqNullSafe("delete").alias("deleted"), "data"), "seq").alias("last"))
        self.rows = cut_lineage(last.where("NOT last.deleted").select("source", "id", "last.data"))

    def table(self, name: str, **columns: str) -> DataFrame:
        """One table as ``id`` and the given columns, each with its type, written as ``field: type`` or just a type."""
        data = F.parse_json("data")
        fields = {}
        for column, kind in columns.items():
            field, _, type_name = kind.rpartition(":")
            fields[column] = F.try_variant_get(data, f"$.{field or column}", type_name.strip())
        return self.rows.where(F.col("source") == name).select("id", *(value.alias(name) for name, value in fields.items()))


def shop_tables(spark: SparkSession, base: str) -> ShopTables:
    return ShopTables(one_per_seq(read_table(spark, base, "change_log_raw").select("seq", "value")))


def order_line_wide(spark: SparkSession, base: str) -> DataFrame:
    """Every order line left, with its order, customer, province and product; nulls for what is missing.

    The joins are left to adaptive execution: small tables go to every task, and of large
    ones a product or customer with very many lines is split over several tasks.
    """
    shop = shop_tables(spark, base)
    lines = shop.table("order_detail", order_id="bigint", sku_id="bigint", sku_num="int", order_price="decimal(18,2)")
    orders = shop.table("order_info", user_id="bigint", province_id="bigint", order_status="string")
    skus = shop.table("sku_info", sku_name="string", spu_id="bigint", tm_id="bigint")
    wide = lines.withColumnRenamed("id", "line_id")
    for key, table in (("order_id", orders), ("user_id", shop.table("user_info", user_name="name:string")),
                       ("province_id", shop.table("base_province", province_name="name:string")), ("sku_id", skus),
                       ("spu_id", shop.table("spu_info", spu_name="string")), ("tm_id", shop.table("base_trademark", tm_name="string"))):
        wide = wide.join(table.withColumnRenamed("id", key), key, "left")
    return wide.select("line_id", "order_id", "sku_id", "sku_num", "order_price", "user_id", "province_id", "order_status",
                       "user_name", "province_name", "sku_name", "spu_id", "tm_id", "spu_name", "tm_name")


def payment_reconciliation(spark: SparkSession, base: str) -> DataFrame:
    """What each order is owed, was paid and still differs by; payments without an order id share one row.

    Orders and payments are added up together instead of joined, so each counts once,
    whichever exists, and an order with very many payments is summed where they are read.
    """
    shop = shop_tables(spark, base)
    amount = "total_amount:decimal(18,2)"
    orders = shop.table("order_info", order_amount=amount).select(
        F.col("id").alias("order_id"), "order_amount", F.lit(0).alias("payments"), F.lit(None).cast("decimal(18,2)").alias("paid"))
    payments = shop.table("payment_info", order_id="bigint", paid=amount).select(
        "order_id", F.lit(None).cast("decimal(18,2)").alias("order_amount"), F.lit(1).alias("payments"), "paid")
    sums = orders.unionByName(payments).groupBy("order_id").agg(
        F.max("order_amount").alias("order_amount"), F.sum("payments").alias("payments"),
        F.coalesce(F.sum("paid"), F.lit(0)).cast("decimal(28,2)").alias("paid_amount"))
    return sums.withColumn("difference", (F.col("paid_amount") - F.col("order_amount")).cast("decimal(28,2)"))


def written_date(text: str):
    """The date of ``YYYY-MM-DD hh:mm:ss`` text as written, whatever the time zone; null for other texts."""
    exact = F.col(text).rlike(r"^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d$")
    return F.when(exact, F.col(text).try_cast("timestamp_ntz")).cast("date")


def sales_report(spark: SparkSession, base: str) -> DataFrame:
    """Lines, orders, buyers and amount per day, province and trademark, with subtotals.

    ``level`` counts the columns that a row groups by: 3 for day, province and trademark, down
    to 0 for the grand total. It tells the null of a subtotal from that of a missing value.
    Lines are first added up per order, so an order or buyer is counted from few rows.
    """
    shop = shop_tables(spark, base)
    lines = shop.table("order_detail", order_id="bigint", sku_id="bigint", sku_num="int", order_price="decimal(18,2)")
    orders = shop.table("order_info", user_id="bigint", province_id="bigint", created="create_time:string").select(
        F.col("id").alias("order_id"), "user_id", "province_id", written_date("created").alias("day"))
    skus = shop.table("sku_info", tm_id="bigint").withColumnRenamed("id", "sku_id")
    groups = ["day", "province_id", "tm_id"]
    per_order = lines.join(orders, "order_id", "left").join(skus, "sku_id", "left").groupBy(*groups, "order_id", "user_id").agg(
        F.count("*").alias("lines"), F.sum(F.col("sku_num") * F.col("order_price")).alias("amount"))
    # Spark's grouping id has one bit for each column that a row does not group by.
    return per_order.rollup(*groups).agg(
        (F.lit(3) - F.bit_count(F.grouping_id())).cast("int").alias("level"), F.sum("lines").alias("lines"),
        F.count_distinct("order_id").alias("orders"), F.count_distinct("user_id").alias("buyers"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(38,2)").alias("amount")).select(
        "level", *groups, "lines", "orders", "buyers", "amount")


def row_versions(changes: DataFrame) -> DataFrame:
    """Every version that a shop table's row has had, with the time it was valid.

    ``changes`` has ``seq``, ``received_at`` and ``value``. In ``seq`` order, each change of a row
    ends its current version, and all but deletes start a new one. The next change is the
    previous one in descending order, which a bucketed scan finds: a row that changes all the
    time is worked on by many tasks.
    """
    v = F.col("v")
    rows = cut_lineage(parse_payloads(one_per_seq(changes.select("seq", "received_at", "value"))).where("is_object").select(
        "seq", "received_at", js.field_text(v, "$.table").alias("table_name"), js.field_text(v, "$.data.id").alias("id"),
        F.lower(js.field_text(v, "$.type")).eqNullSafe("delete").alias("deleted"),
        js.field_json(v, "$.data").alias("data")).where("table_name IS NOT NULL AND id IS NOT NULL"))
    times = scan.previous_value(rows.select("seq", "received_at", "table_name", "id", (-F.col("seq")).alias("backwards")),
                                ["table_name", "id"], ["backwards"], "received_at", "valid_to")
    return rows.where("NOT deleted").join(times.select("seq", "valid_to"), "seq").select(
        "seq", "table_name", "id", "data", F.col("received_at").alias("valid_from"), "valid_to")


def row_version_history(spark: SparkSession, base: str) -> DataFrame:
    """All past and current versions of the shop database's rows, to join facts to the values of their own time."""
    return row_versions(read_table(spark, base, "change_log_raw"))


CURRENT_ROWS_SQL = """
WITH last AS (
    SELECT json_extract_string(value, '$.table') AS source, json_extract_string(value, '$.data.id')::BIGINT AS id,
           arg_max(value, seq) AS value
    FROM (SELECT DISTINCT seq, value FROM change_log_raw WHERE json_valid(value) AND json_type(value) = 'OBJECT')
    WHERE json_type(value, '$.data') = 'OBJECT' AND json_extract_string(value, '$.data.id') IS NOT NULL
    GROUP BY ALL),
kept AS (
    SELECT source, id, json_extract(value, '$.data') AS d FROM last
    WHERE lower(coalesce(json_extract_string(value, '$.type'), '')) <> 'delete')
"""

ORDER_LINE_WIDE_SQL = CURRENT_ROWS_SQL + """
SELECT l.id AS line_id, (l.d->>'order_id')::BIGINT AS order_id, (l.d->>'sku_id')::BIGINT AS sku_id, (l.d->>'sku_num')::INT AS sku_num,
       (l.d->>'order_price')::DECIMAL(18, 2) AS order_price, (o.d->>'user_id')::BIGINT AS user_id,
       (o.d->>'province_id')::BIGINT AS province_id, o.d->>'order_status' AS order_status, u.d->>'name' AS user_name,
       p.d->>'name' AS province_name, s.d->>'sku_name' AS sku_name, (s.d->>'spu_id')::BIGINT AS spu_id,
       (s.d->>'tm_id')::BIGINT AS tm_id, b.d->>'spu_name' AS spu_name, t.d->>'tm_name' AS tm_name
FROM (SELECT * FROM kept WHERE source = 'order_detail') l
LEFT JOIN kept o ON o.source = 'order_info' AND o.id = (l.d->>'order_id')::BIGINT
LEFT JOIN kept u ON u.source = 'user_info' AND u.id = (o.d->>'user_id')::BIGINT
LEFT JOIN kept p ON p.source = 'base_province' AND p.id = (o.d->>'province_id')::BIGINT
LEFT JOIN kept s ON s.source = 'sku_info' AND s.id = (l.d->>'sku_id')::BIGINT
LEFT JOIN kept b ON b.source = 'spu_info' AND b.id = (s.d->>'spu_id')::BIGINT
LEFT JOIN kept t ON t.source = 'base_trademark' AND t.id = (s.d->>'tm_id')::BIGINT
"""

PAYMENT_RECONCILIATION_SQL = CURRENT_ROWS_SQL + """
, orders AS (SELECT id AS order_id, (d->>'total_amount')::DECIMAL(18, 2) AS order_amount FROM kept WHERE source = 'order_info'),
paid AS (SELECT (d->>'order_id')::BIGINT AS order_id, count(*) AS payments, sum((d->>'total_amount')::DECIMAL(18, 2)) AS paid_amount
         FROM kept WHERE source = 'payment_info' GROUP BY ALL)
SELECT coalesce(o.order_id, p.order_id) AS order_id, order_amount, coalesce(payments, 0) AS payments,
       coalesce(paid_amount, 0)::DECIMAL(28, 2) AS paid_amount, (coalesce(paid_amount, 0) - order_amount)::DECIMAL(28, 2) AS difference
FROM orders o FULL JOIN paid p ON o.order_id = p.order_id
"""

SALES_REPORT_SQL = CURRENT_ROWS_SQL + """
, lines AS (
    SELECT CASE WHEN regexp_full_match(o.d->>'create_time', '\\d{4}-\\d\\d-\\d\\d \\d\\d:\\d\\d:\\d\\d')
                THEN TRY_CAST(o.d->>'create_time' AS TIMESTAMP) END::DATE AS day,
           (o.d->>'province_id')::BIGINT AS province_id, (s.d->>'tm_id')::BIGINT AS tm_id, (l.d->>'order_id')::BIGINT AS order_id,
           (o.d->>'user_id')::BIGINT AS user_id, (l.d->>'sku_num')::INT * (l.d->>'order_price')::DECIMAL(18, 2) AS amount
    FROM (SELECT * FROM kept WHERE source = 'order_detail') l
    LEFT JOIN kept o ON o.source = 'order_info' AND o.id = (l.d->>'order_id')::BIGINT
    LEFT JOIN kept s ON s.source = 'sku_info' AND s.id = (l.d->>'sku_id')::BIGINT)
SELECT 3 - bit_count(GROUPING(day, province_id, tm_id)) AS level, day, province_id, tm_id, count(*) AS lines,
       count(DISTINCT order_id) AS orders, count(DISTINCT user_id) AS buyers, coalesce(sum(amount), 0)::DECIMAL(38, 2) AS amount
FROM lines GROUP BY ROLLUP (day, province_id, tm_id)
"""

ROW_VERSION_HISTORY_SQL = """
WITH changes AS (
    SELECT seq, received_at, json_extract_string(value, '$.table') AS table_name, json_extract_string(value, '$.data.id') AS id,
           json_extract_string(value, '$.type') AS type, json_extract(value, '$.data')::VARCHAR AS data
    FROM (SELECT DISTINCT seq, received_at, value FROM change_log_raw WHERE json_valid(value) AND json_type(value) = 'OBJECT')),
timed AS (
    SELECT *, lead(received_at) OVER (PARTITION BY table_name, id ORDER BY seq) AS valid_to
    FROM changes WHERE table_name IS NOT NULL AND id IS NOT NULL)
SELECT seq, table_name, id, data, received_at AS valid_from, valid_to FROM timed WHERE lower(coalesce(type, '')) <> 'delete'
"""
