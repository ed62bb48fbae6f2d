"""Running values in arrival order that stay parallel under skew.

A running count, sum, maximum, previous value or top-k "per key, in seq
order" is naturally a window partitioned by the key. With a hot key (or no
key at all) that window runs in one task. Here rows are laid out by
``(key, bucket)``, where a bucket is one of as many equal-count ranges of the
order column as there are shuffle partitions (edges from approximate
quantiles, so bursts are split too). Each bucket is scanned by its own task; the
value carried in from earlier buckets comes from a small per-bucket summary
table that is scanned separately and joined back.

The plan per job is: one shuffle of the rows on ``(key, bucket)`` (which also
removes copies of a record), an aggregate of the summaries on the same
partitioning, a scan over the summary table (one row per key and bucket),
and a join back that Spark turns into a broadcast when the measured summary
is small, or a shuffle of the summary side only otherwise.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

KEY = "_scan_key"
BUCKET = "_scan_bucket"


@dataclass
class ScanLayout:
    """Rows laid out for a bucketed scan."""

    rows: DataFrame
    keys: list[str]
    order: list[str]

    def within(self) -> Window:
        """Window over one key's rows inside one bucket, in scan order."""
        return Window.partitionBy(KEY, BUCKET).orderBy(*self.order)

    def running(self) -> Window:
        return self.within().rowsBetween(Window.unboundedPreceding, Window.currentRow)

    def before(self) -> Window:
        return self.within().rowsBetween(Window.unboundedPreceding, -1)


def key_column(keys: list[str]) -> Column:
    """A single grouping column for ``keys``; struct equality treats nulls as equal."""
    if not keys:
        return F.lit(0)
    return F.struct(*[F.col(k) for k in keys])


def bucket_column(df: DataFrame, column: str, buckets: int | None = None) -> DataFrame:
    """Add ``BUCKET``: up to ``buckets`` equal-count ranges of ``column``, monotone in the column.

    There are as many buckets as the session has shuffle partitions unless ``buckets``
    is given, so the plan is the same at every input size. Edges are approximate quantiles
    of the column (one pass over it; at most ``buckets - 1`` edges reach the driver, as in
    a range partitioning), so a burst of arrivals in a narrow range is split like any
    other stretch of rows.
    """
    buckets = buckets or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    probabilities = [i / buckets for i in range(1, buckets)]
    edges = sorted(set(df.approxQuantile(column, probabilities, 0.5 / buckets))) if probabilities else []
    if not edges:  # one bucket was asked for, or the column has no values
        return df.withColumn(BUCKET, F.lit(0).cast("long"))
    bucketizer = Bucketizer(splits=[-math.inf, *edges, math.inf], inputCol="_scan_order", outputCol=BUCKET,
                            handleInvalid="keep")
    ordered = df.withColumn("_scan_order", F.col(column).cast("double"))
    return bucketizer.transform(ordered).withColumn(BUCKET, F.col(BUCKET).cast("long")).drop("_scan_order")


def layout(df: DataFrame, keys: list[str], order: list[str], unique: list[str] | None = None,
           buckets: int | None = None) -> ScanLayout:
    """Assign buckets by ranges of ``order[0]`` and co-locate each (key, bucket).

    ``unique`` names the columns that identify a record (``["seq"]`` by
    default); copies are removed inside the same partitioning, so the
    de-duplication costs no extra shuffle. Copies share ``order[0]``, so they
    always share a bucket.
    """
    unique = unique or ["seq"]
    bucketed = bucket_column(df.withColumn(KEY, key_column(keys)), order[0], buckets)
    rows = bucketed.repartition(KEY, BUCKET).dropDuplicates([KEY, BUCKET] + unique)
    return ScanLayout(rows, list(keys), list(order))


def carry_in(summary: DataFrame, columns: dict[str, tuple[str, str]], keyed: bool) -> DataFrame:
    """For each (key, bucket) summary row, combine the values of all earlier buckets.

    ``columns`` maps an output name to ``(how, summary column)`` with ``how``
    one of ``sum``, ``max``, ``min`` or ``last``. Buckets with no earlier
    bucket get null.
    """
    w = Window.partitionBy(KEY).orderBy(BUCKET) if keyed else Window.orderBy(BUCKET)
    earlier = w.rowsBetween(Window.unboundedPreceding, -1)
    out = summary
    for name, (how, col) in columns.items():
        if how == "sum":
            expr = F.sum(col).over(earlier)
        elif how == "max":
            expr = F.max(col).over(earlier)
        elif how == "min":
            expr = F.min(col).over(earlier)
        elif how == "last":
            expr = F.lag(col).over(w)
        else:
            raise ValueError(how)
        out = out.withColumn(name, expr)
    return out


def attach(scan: ScanLayout, carried: DataFrame) -> DataFrame:
    """Join the carried values back to every row of their (key, bucket).

    Without keys the summary has one row per bucket, so at most one per
    shuffle partition, and is broadcast. With keys Spark measures the summary at
    run time and broadcasts it only when small; the rows side is already
    partitioned on (key, bucket), so only the summary side moves otherwise.
    """
    if not scan.keys:
        carried = F.broadcast(carried.drop(KEY))
        return scan.rows.join(carried, [BUCKET], "left")
    return scan.rows.join(carried, [KEY, BUCKET], "left")


def drop_scan_columns(df: DataFrame) -> DataFrame:
    return df.drop(KEY, BUCKET)


def running_count(df: DataFrame, keys: list[str], order: list[str], out: str = "n",
                  unique: list[str] | None = None, buckets: int | None = None) -> DataFrame:
    """Number of records of the same key at or before each record, in ``order``."""
    scan = layout(df, keys, order, unique, buckets)
    summary = scan.rows.groupBy(KEY, BUCKET).agg(F.count(F.lit(1)).alias("_part"))
    carried = carry_in(summary, {"_carry": ("sum", "_part")}, bool(keys)).drop("_part")
    rows = attach(scan, carried)
    result = rows.withColumn(out, F.coalesce(F.col("_carry"), F.lit(0)) + F.row_number().over(scan.within()))
    return drop_scan_columns(result.drop("_carry"))


def running_sum(df: DataFrame, keys: list[str], order: list[str], value: str, out: str,
                count_out: str | None = None, unique: list[str] | None = None,
                buckets: int | None = None) -> DataFrame:
    """Cumulative sum of ``value`` (and optionally the running row count) per key."""
    scan = layout(df, keys, order, unique, buckets)
    summary = scan.rows.groupBy(KEY, BUCKET).agg(F.sum(value).alias("_psum"),
                                                 F.count(F.lit(1)).alias("_pcnt"))
    carried = carry_in(summary, {"_csum": ("sum", "_psum"), "_ccnt": ("sum", "_pcnt")},
                       bool(keys)).drop("_psum", "_pcnt")
    rows = attach(scan, carried)
    result = rows.withColumn(out, F.coalesce(F.col("_csum"), F.lit(0)) + F.sum(value).over(scan.running()))
    if count_out:
        result = result.withColumn(count_out, F.coalesce(F.col("_ccnt"), F.lit(0))
                                   + F.count(F.lit(1)).over(scan.running()))
    return drop_scan_columns(result.drop("_csum", "_ccnt"))


def max_before(df: DataFrame, keys: list[str], order: list[str], value: str, out: str,
               unique: list[str] | None = None, buckets: int | None = None) -> DataFrame:
    """Largest ``value`` among records of the same key strictly before each record."""
    scan = layout(df, keys, order, unique, buckets)
    summary = scan.rows.groupBy(KEY, BUCKET).agg(F.max(value).alias("_pmax"))
    carried = carry_in(summary, {"_cmax": ("max", "_pmax")}, bool(keys)).drop("_pmax")
    rows = attach(scan, carried)
    result = rows.withColumn(out, F.greatest(F.col("_cmax"), F.max(value).over(scan.before())))
    return drop_scan_columns(result.drop("_cmax"))


def previous_value(df: DataFrame, keys: list[str], order: list[str], value: str, out: str,
                   unique: list[str] | None = None, buckets: int | None = None) -> DataFrame:
    """``value`` of the previous record of the same key (null for the key's first record)."""
    scan = layout(df, keys, order, unique, buckets)
    ordered = F.struct(*[F.col(c) for c in scan.order])
    summary = scan.rows.groupBy(KEY, BUCKET).agg(F.max_by(value, ordered).alias("_plast"))
    carried = carry_in(summary, {"_clast": ("last", "_plast")}, bool(keys)).drop("_plast")
    rows = attach(scan, carried)
    first_in_bucket = F.row_number().over(scan.within()) == 1
    result = rows.withColumn(out, F.when(first_in_bucket, F.col("_clast"))
                             .otherwise(F.lag(value).over(scan.within())))
    return drop_scan_columns(result.drop("_clast"))


def stacked_top(df: DataFrame, value: str, window: Window, k: int, out: str) -> DataFrame:
    """Add ``out``: the k largest ``value`` so far in ``window`` order, descending, duplicates kept.

    The j-th largest so far is the running maximum of ``least(v, (j-1)-th
    largest before this row)``, a term that is null while that is null. This
    needs k running windows instead of a growing collected list. ``value``
    must not be null.
    """
    running = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    names: list[str] = []
    for j in range(k):
        name = f"_{out}_{j}"
        if j == 0:
            df = df.withColumn(name, F.max(value).over(running))
        else:
            prev = F.lag(F.col(names[-1])).over(window)
            df = df.withColumn(f"{name}_term", F.when(prev.isNotNull(), F.least(F.col(value), prev)))
            df = df.withColumn(name, F.max(f"{name}_term").over(running)).drop(f"{name}_term")
        names.append(name)
    tops = F.filter(F.array(*[F.col(n) for n in names]), lambda x: x.isNotNull())
    return df.withColumn(out, tops).drop(*names)


def running_top(df: DataFrame, keys: list[str], order: list[str], value: str, out: str, k: int = 3,
                unique: list[str] | None = None, buckets: int | None = None) -> DataFrame:
    """The ``k`` largest values of the same key so far, as a descending array, duplicates kept."""
    scan = layout(df, keys, order, unique, buckets)
    rows = stacked_top(scan.rows, value, scan.within(), k, "_prefix")
    # Top-k of each whole bucket, then of every bucket up to and including it.
    ordered = F.struct(*[F.col(c) for c in scan.order])
    summary = rows.groupBy(KEY, BUCKET).agg(F.max_by("_prefix", ordered).alias("_bucket_top"))
    flat = summary.select(KEY, BUCKET, F.posexplode("_bucket_top").alias("_pos", "_v"))
    flat_order = (Window.partitionBy(KEY) if keys else Window.partitionBy(F.lit(0))).orderBy(BUCKET, "_pos")
    flat = stacked_top(flat, "_v", flat_order, k, "_through")
    through = flat.groupBy(KEY, BUCKET).agg(F.max_by("_through", "_pos").alias("_through"))
    carried = carry_in(through, {"_carry": ("last", "_through")}, bool(keys)).drop("_through")
    joined = attach(ScanLayout(rows, scan.keys, scan.order), carried)
    empty = F.array().cast(f"array<{df.schema[value].dataType.simpleString()}>")
    merged = F.slice(F.sort_array(F.concat(F.coalesce(F.col("_carry"), empty), F.col("_prefix")),
                                  asc=False), 1, k)
    return drop_scan_columns(joined.withColumn(out, merged).drop("_carry", "_prefix"))
