"""Event-time windows with a shared watermark, allowed lateness and revisions.

Rows are taken in arrival order (``seq``). For each row let ``M`` be the
largest event time among rows that arrived strictly earlier, over all keys
(the watermark is shared), and ``end`` its window's end:

* ``on_time``      no ``M`` yet, or ``M - delay < end``: part of the window's first firing;
* ``late_allowed`` ``end <= M - delay < end + lateness``: the window fires again, cumulatively;
* ``too_late``     ``M - delay >= end + lateness``: never counted; sent to a late output.

``M`` is a global running maximum in arrival order, computed with the
bucketed scan so no task sees the whole feed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keelson.operators import scan

ON_TIME = "on_time"
LATE_ALLOWED = "late_allowed"
TOO_LATE = "too_late"


def classify(df: DataFrame, size: int, delay: int, lateness: int, ts: str = "ts",
             buckets: int | None = None) -> DataFrame:
    """Add ``_start`` and ``_end`` (epoch window bounds) and ``class`` to each record."""
    with_m = scan.max_before(df, [], ["seq"], ts, "_m", buckets=buckets)
    start = F.col(ts) - F.pmod(F.col(ts), F.lit(size))
    end = start + size
    mark = F.col("_m") - delay
    cls = (F.when(F.col("_m").isNull() | (mark < end), ON_TIME)
            .when(mark < end + lateness, LATE_ALLOWED)
            .otherwise(TOO_LATE))
    return with_m.withColumn("_start", start).withColumn("_end", end).withColumn("class", cls).drop("_m")


def firings(classified: DataFrame, keys: list[str], value: str = "vc") -> DataFrame:
    """One row per window firing, with the aggregates of everything it includes.

    The first firing of a (key, window) covers its on-time rows; each
    late-allowed row (in ``seq`` order) adds a firing that includes it and all
    earlier included rows; a window with no on-time rows first fires at its
    first late row. Every on-time row of a window arrives before any late
    row of it (the watermark only grows), so one running aggregate per window
    is enough: the last on-time row and every late row carry a firing.

    Output: keys, ``_start``, ``_end``, ``revision``, ``n``, ``first`` (struct
    of seq, ts, value of the earliest included row) and ``value_sum``.
    """
    group = keys + ["_start", "_end"]
    arrivals = Window.partitionBy(*group).orderBy("seq")
    running = arrivals.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    late = F.col("class") == LATE_ALLOWED
    following = F.lead("class").over(arrivals)
    counted = classified.where(F.col("class") != TOO_LATE).select(
        *group,
        (late | following.isNull() | (following == LATE_ALLOWED)).alias("_fires"),
        (F.count_if(late).over(running) - F.when(F.first("class").over(running) == ON_TIME, 0).otherwise(1))
        .cast("int").alias("revision"),
        F.count(F.lit(1)).over(running).alias("n"),
        F.first(F.struct("seq", "ts", value)).over(running).alias("first"),
        F.sum(value).over(running).alias("value_sum"))
    return counted.where("_fires").drop("_fires")
