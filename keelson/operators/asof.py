"""Labelling rows with the latest control value at their time (a backward as-of join).

Data and control rows share a clock. For each data row the control row with
the largest clock at or before it wins; a control row wins a tie with a data
row, and among control rows with equal clocks the larger ``seq`` is later.

Plan: time is cut into buckets of ``bucket_size``. Within a bucket, data and
control rows are merged and scanned in clock order, carrying the last control
value forward. The value entering a bucket comes from a table with one row
per bucket (its size is bounded by the time span over ``bucket_size``),
which is broadcast. Data rows of a busy bucket are spread over as many
salts as it needs (its rows over ``rows_per_task``) by a hash of ``seq``;
each salt of that bucket receives its own copy of the bucket's control rows,
so no pairs of data and control rows are formed and quiet buckets copy
nothing. The salt table has one row per bucket and is broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_ROWS_PER_TASK = 1 << 20


def latest_control(data: DataFrame, control: DataFrame, clock: str = "ts", value: str = "value",
                   out: str = "control_value", bucket_size: int = 3600,
                   rows_per_task: int | None = None) -> DataFrame:
    """Add ``out``: the latest control ``value`` at or before each data row's ``clock``.

    ``data`` and ``control`` must each hold one row per ``seq``.
    """
    rows_per_task = rows_per_task or DEFAULT_ROWS_PER_TASK

    def bucket(c):
        return ((F.col(c) - F.pmod(F.col(c), F.lit(bucket_size))) / bucket_size).cast("long")

    data = data.withColumn("_b", bucket(clock))
    ctl = control.select(F.col("seq").alias("_cseq"), F.col(clock).alias("_cts"),
                         F.col(value).alias("_cval")).withColumn("_b", bucket("_cts"))

    # Salts per bucket, from its data rows: one row per bucket, broadcast to both sides.
    salts = (data.groupBy("_b").agg(F.count(F.lit(1)).alias("_rows"))
                 .select("_b", F.greatest(F.lit(1), F.ceil(F.col("_rows") / rows_per_task)).cast("int")
                         .alias("_salts")))
    salts = F.broadcast(salts)

    # Latest control value of all buckets before each bucket.
    ctl_last = ctl.groupBy("_b").agg(F.max(F.struct("_cts", "_cseq", "_cval")).alias("_last"))
    buckets = data.select("_b").distinct().withColumn("_last", F.lit(None).cast(ctl_last.schema["_last"].dataType))
    per_bucket = ctl_last.unionByName(buckets).groupBy("_b").agg(F.max("_last").alias("_last"))
    before = Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    carried = per_bucket.select("_b", F.last("_last", ignorenulls=True).over(before).alias("_carry"))

    # Merge both sides per (bucket, salt) and scan in clock order.
    data_rows = (data.join(salts, ["_b"])
                     .withColumn("_salt", F.pmod(F.xxhash64("seq"), F.col("_salts")).cast("int"))
                     .withColumn("_kind", F.lit(1)).withColumn("_order_seq", F.col("seq")).drop("_salts"))
    ctl_rows = ctl.join(salts, ["_b"]).select(
        "_b", F.explode(F.sequence(F.lit(0), F.col("_salts") - 1)).alias("_salt"),
        F.col("_cts").alias(clock), F.lit(0).alias("_kind"), F.col("_cseq").alias("_order_seq"),
        F.struct("_cts", "_cseq", "_cval").alias("_ctl"))
    merged = data_rows.unionByName(ctl_rows, allowMissingColumns=True)
    scan_window = (Window.partitionBy("_b", "_salt").orderBy(clock, "_kind", "_order_seq")
                   .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    merged = merged.withColumn("_inbucket", F.last("_ctl", ignorenulls=True).over(scan_window))
    labelled = merged.where(F.col("_kind") == 1).join(F.broadcast(carried), ["_b"], "left")
    latest = F.coalesce(F.col("_inbucket"), F.col("_carry"))
    return labelled.withColumn(out, latest["_cval"]).drop(
        "_b", "_salt", "_kind", "_order_seq", "_ctl", "_inbucket", "_carry")
