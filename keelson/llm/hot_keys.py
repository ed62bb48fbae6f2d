"""Joining totals back to rows where a few keys may have most of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HOT_SHARE = 1000  # a key is hot from one in this many rows on, so there are no more hot keys than this


def join_totals(rows: DataFrame, totals: DataFrame, on: str, n: str) -> DataFrame:
    """Inner join of ``rows`` with one row of ``totals`` per key, where column ``n`` counts the key's rows.

    Rows of hot keys stay where they are and the totals of those keys, a thousand rows at
    most, go to them. Only rows of other keys are shuffled, so no task gets a hot key.
    Both tables are read twice and should be written ones. Keys must not be null.
    """
    limit = F.lit(totals.agg(F.sum(n)).first()[0] or 0) / HOT_SHARE
    hot = F.broadcast(totals.where(F.col(n) > limit))
    rest = rows.join(F.broadcast(hot.select(on)), on, "left_anti")
    return rows.join(hot, on).unionByName(rest.join(totals.where(F.col(n) <= limit), on))
