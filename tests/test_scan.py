"""Bucket layout of the prefix scan."""

from __future__ import annotations

from pyspark.sql import functions as F

from keelson.operators import scan


def test_burst_is_split_into_equal_count_buckets(spark):
    # 2,000 records arrive in a narrow burst, 20 more are spread over a huge seq range.
    burst = [(s,) for s in range(1_000_000, 1_002_000)]
    spread = [(s * 10**12,) for s in range(1, 21)]
    df = spark.createDataFrame(burst + spread, "seq long")
    bucketed = scan.bucket_column(df, "seq", buckets=20)
    sizes = [r["count"] for r in bucketed.groupBy(scan.BUCKET).count().collect()]
    assert len(sizes) >= 19
    assert sum(sizes) == 2020
    assert max(sizes) <= 250


def test_buckets_follow_the_order_column(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5000).alias("seq"))
    bucketed = scan.bucket_column(df, "seq", buckets=17)
    ranges = bucketed.groupBy(scan.BUCKET).agg(F.min("seq").alias("lo"), F.max("seq").alias("hi")).orderBy(scan.BUCKET)
    rows = ranges.collect()
    assert all(a["hi"] < b["lo"] for a, b in zip(rows, rows[1:]))


def test_empty_input_gives_no_rows(spark):
    empty = spark.createDataFrame([], "seq long, id string, vc long")
    assert scan.running_sum(empty, ["id"], ["seq"], "vc", "total").collect() == []
    assert scan.max_before(empty, [], ["seq"], "vc", "largest").collect() == []
