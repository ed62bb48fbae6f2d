"""Source helpers: topic records and partitions, JDBC names and round trip, line readers."""

from __future__ import annotations

import os


from keelson.sources import lines, topics


def test_producer_options():
    opts = topics.producer_options("b1:9092,b2:9092", "ods_base_log")
    assert opts["kafka.compression.type"] == "lz4"
    assert opts["kafka.retries"] == "10"
    assert opts["kafka.batch.size"] == str(32 * 1024)
    assert opts["kafka.linger.ms"] == "100"
    assert opts["kafka.buffer.memory"] == str(32 * 1024 * 1024)
    assert opts["topic"] == "ods_base_log" and opts["kafka.bootstrap.servers"] == "b1:9092,b2:9092"


def test_records_and_hot_partitions(spark):
    # Made-up keys: hot marker, look-alikes and a null key.
    rows = [(1, "x_hot_data_1", "v1"), (2, "x", "v2"), (3, None, "v3"), (4, "HOT_DATA", "v4"), (5, "hot_datum", "v5")]
    df = spark.createDataFrame(rows, "seq long, msg_key string, value string")
    records = topics.as_records(df, "msg_key", "value", partition=topics.hot_key_partition("msg_key", "seq", 4))
    got = {r["value"]: (r["key"], r["partition"]) for r in records.collect()}
    assert records.columns == ["key", "value", "partition"]
    assert got["v1"] == ("x_hot_data_1", 3)
    assert all(0 <= got[v][1] <= 2 for v in ("v2", "v3", "v4", "v5"))
    single = topics.as_records(df, "msg_key", "value", partition=topics.hot_key_partition("msg_key", "seq", 1))
    assert {r["partition"] for r in single.collect()} == {0}


def test_line_readers(spark, scratch):
    path = os.path.join(scratch, "feed")
    os.makedirs(path)
    with open(os.path.join(path, "a.txt"), "w") as fh:
        fh.write("s1,1,2\ns2 3 4\n\n")
    assert [r["value"] for r in lines.read_lines(spark, path).collect()] == ["s1,1,2", "s2 3 4", ""]
    stream = lines.stream_lines(spark, path)
    assert stream.isStreaming and stream.columns == ["value", "arrival_ts"]
