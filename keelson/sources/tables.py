"""Reading the feed tables.

Every feed is delivered at least once: a record may appear again as an exact
copy with the same ``seq``. Jobs therefore count records, not rows, and use
:func:`one_per_seq` (or an equivalent grouping on ``seq``) before counting.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(base: str, name: str) -> str:
    return os.path.join(base, f"{name}.parquet")


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """One feed table stored as ``{base}/{name}.parquet``.

    Only the columns a job later selects are read: Catalyst prunes the scan
    and pushes filters into the Parquet reader.
    """
    return spark.read.parquet(table_path(base, name))


def one_per_seq(df: DataFrame, seq: str = "seq") -> DataFrame:
    """Keep one row per ``seq``: rows that share ``seq`` are copies of one record.

    Planned as a hash aggregate on ``seq`` with a map-side partial step, so
    copies inside a partition collapse before the shuffle; ``seq`` is unique
    per record, so the shuffle cannot be skewed by a hot key.
    """
    return df.dropDuplicates([seq])
