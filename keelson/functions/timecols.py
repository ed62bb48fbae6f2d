"""Event-time helpers: epoch numbers to timestamps, windows and UTC dates.

Everything is plain arithmetic on built-in expressions, so it stays inside
whole-stage code generation and does not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECOND = "s"
MILLISECOND = "ms"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_timestamp(epoch, unit: str = SECOND) -> Column:
    """An epoch number in seconds or milliseconds as a timestamp."""
    epoch = _col(epoch)
    return F.timestamp_seconds(epoch) if unit == SECOND else F.timestamp_millis(epoch)


def tumbling_start(epoch, size: int) -> Column:
    """Start of the epoch-aligned window ``[k*size, k*size + size)`` holding ``epoch``."""
    epoch = _col(epoch)
    return epoch - F.pmod(epoch, F.lit(size))


def tumbling_bounds(epoch, size: int, unit: str = SECOND,
                    names=("window_start", "window_end")) -> list[Column]:
    """``window_start`` and ``window_end`` timestamps of a tumbling window."""
    start = tumbling_start(epoch, size)
    return [to_timestamp(start, unit).alias(names[0]),
            to_timestamp(start + F.lit(size), unit).alias(names[1])]


def sliding_window(epoch, size: str, slide: str, unit: str = SECOND) -> Column:
    """Epoch-aligned sliding windows as Spark's ``window`` struct (one row per window)."""
    return F.window(to_timestamp(epoch, unit), size, slide)


def utc_date(ts) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(ts)) / F.lit(86400)).cast("int"))


def utc_date_of_epoch(epoch, unit: str = MILLISECOND) -> Column:
    """UTC calendar date of an epoch number."""
    per_day = 86400 if unit == SECOND else 86400000
    epoch = _col(epoch)
    return F.date_from_unix_date(((epoch - F.pmod(epoch, F.lit(per_day))) / per_day).cast("int"))


def with_event_time(df, column: str, unit: str = SECOND, delay: str | None = None, out: str = "event_time"):
    """Declare event time: ``out`` as a timestamp from an epoch column, with tolerated disorder.

    On a stream, ``delay`` (for example ``"2 seconds"``) becomes Spark's
    watermark, so stateful operators can drop state and late rows; a batch
    frame only gains the timestamp column.
    """
    timed = df.withColumn(out, to_timestamp(column, unit))
    if delay is not None and df.isStreaming:
        timed = timed.withWatermark(out, delay)
    return timed
