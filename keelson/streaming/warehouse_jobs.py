"""Stream forms of the warehouse jobs: app-log repair and split, change filtering,
routing and dimension upserts, and the raw-log archive.

Each runs in ``foreachBatch`` and writes its outputs under ``batch_id=N``
folders (or partitions), so a replayed batch overwrites exactly what it wrote
before: no output is lost or duplicated across a stop and restart. A record
is a copy, and skipped, only if an earlier batch had its ``seq``; records may
arrive in any order.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keelson.functions.timecols import utc_date
from keelson.plans import warehouse as wh
from keelson.plans.messaging import file_sized
from keelson.session import job_folder
from keelson.streaming.runner import run_available, table_stream
from keelson.streaming.state import BatchState

ROUTES = (wh.START, wh.DISPLAY, wh.PAGE)
SPLIT_COLUMNS = ["route", "seq", "pos", "mid", "is_new", "page_id", "record"]
DEVICES = T.StructType([T.StructField("mid", T.StringType())])


def app_log_batch(store: BatchState, batch: DataFrame, batch_id: int) -> None:
    """Quarantine non-objects, repair flags against devices seen before, write three routes."""
    records = store.unseen(batch.select("seq", "value").dropDuplicates(["seq"]), batch_id)
    seen = store.load_before("devices", batch_id, DEVICES)
    parsed = wh.parse_payloads(records).persist()
    store.save("quarantine", batch_id, parsed.where(~F.col("is_object")).select("seq", "value"))
    objects = parsed.where("is_object")
    details = wh.split_app_logs(wh.repair_new_flag(objects, seen)).select(*SPLIT_COLUMNS).persist()
    for route in ROUTES:
        store.save(route, batch_id, details.where(F.col("route") == route).drop("route"))
    store.save("devices", batch_id, wh.first_flags(objects).select("mid").join(seen, ["mid"], "left_anti"))
    details.unpersist()
    parsed.unpersist()
    records.unpersist()


def run_app_log_split(stream: DataFrame, folder: str) -> DataFrame:
    """Run over the available input; returns every route's records with a ``route`` column."""
    spark = stream.sparkSession
    store = BatchState(spark, folder)
    run_available(stream.writeStream.foreachBatch(lambda b, i: app_log_batch(store, b, i)),
                  os.path.join(folder, "checkpoint"))
    schema = T.StructType([T.StructField("seq", T.LongType()), T.StructField("pos", T.IntegerType()),
                           T.StructField("mid", T.StringType()), T.StructField("is_new", T.StringType()),
                           T.StructField("page_id", T.StringType()), T.StructField("record", T.StringType())])
    parts = [store.outputs(route, schema).withColumn("route", F.lit(route)) for route in ROUTES]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.select(*SPLIT_COLUMNS)


def stream_app_log_split(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """app_log_split on the raw app-log feed read as a stream, device repair state kept across restarts."""
    folder = folder or job_folder(spark, "stream_app_log_split", base)
    return run_app_log_split(table_stream(spark, base, "app_log_raw"), folder)


def change_batch(store: BatchState, batch: DataFrame, batch_id: int, rules: DataFrame) -> None:
    """Quarantine non-objects, keep records with data, route them, and upsert the dimension state."""
    records = store.unseen(batch.select("seq", "value").dropDuplicates(["seq"]), batch_id)
    parsed = wh.parse_payloads(records).persist()
    store.save("quarantine", batch_id, parsed.where(~F.col("is_object")).select("seq", "value"))
    v = F.col("v")
    changes = (parsed.where("is_object").withColumn("table_name", wh.js.field_text(v, "$.table"))
                     .withColumn("op_type", wh.js.field_text(v, "$.type"))
                     .withColumn("kept", wh.js.non_empty_text(v, "$.data"))
                     .withColumn("data", wh.js.field_json(v, "$.data")))
    store.save("kept", batch_id, changes.where("kept").select("seq", "table_name", "op_type", "data", "value"))
    routed = wh.route_changes(changes, rules).persist()
    wh.write_routed(routed, store.path("routed", batch_id), mode="overwrite")
    dims_schema = T.StructType([T.StructField("sink_table", T.StringType()), T.StructField("pk", T.StringType()),
                                T.StructField("data", T.StringType()), T.StructField("last_seq", T.LongType()),
                                T.StructField("deleted", T.BooleanType())])
    state = store.load("dimensions", batch_id, dims_schema)
    store.save("dimensions", batch_id, wh.merge_dimension_state(state, wh.current_dimension_rows(routed)))
    routed.unpersist()
    parsed.unpersist()
    records.unpersist()


def run_change_pipeline(stream: DataFrame, rules: DataFrame, folder: str) -> BatchState:
    """Run the change-record pipeline over the available input; returns its output store."""
    store = BatchState(stream.sparkSession, folder)
    rules = rules.persist()
    run_available(stream.writeStream.foreachBatch(lambda b, i: change_batch(store, b, i, rules)),
                  os.path.join(folder, "checkpoint"))
    rules.unpersist()
    return store


def kept_changes(store: BatchState) -> DataFrame:
    schema = T.StructType([T.StructField(c, T.LongType() if c == "seq" else T.StringType())
                           for c in ["seq", "table_name", "op_type", "data", "value"]])
    return store.outputs("kept", schema)


def routed_changes(store: BatchState) -> DataFrame:
    """Every routed record written so far, with the sink it was written to."""
    schema = T.StructType([T.StructField("seq", T.LongType()), T.StructField("sink_type", T.StringType()),
                           T.StructField("sink_table", T.StringType()), T.StructField("sink_pk", T.StringType()),
                           T.StructField("pk", T.StringType()), T.StructField("data", T.StringType())])
    return store.outputs("routed", schema)


def current_dimensions(store: BatchState) -> DataFrame:
    """The dimension tables after the latest batch, without deleted keys."""
    last = store.last_batch("dimensions")
    if last is None:
        return store.spark.createDataFrame([], "sink_table string, pk string, data string, last_seq bigint")
    state = store.spark.read.parquet(store.path("dimensions", last))
    return state.where(~F.col("deleted")).select("sink_table", "pk", "data", "last_seq")


def stream_change_log_filter(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """change_log_filter on the change feed read as a stream; rejects go to a quarantine output."""
    folder = folder or job_folder(spark, "stream_change_pipeline", base)
    store = run_change_pipeline(table_stream(spark, base, "change_log_raw"), wh.sink_rules(spark, base), folder)
    return kept_changes(store)


def stream_change_routing(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """change_routing on the change feed read as a stream; each batch written to its sinks once."""
    folder = folder or job_folder(spark, "stream_change_pipeline", base)
    store = run_change_pipeline(table_stream(spark, base, "change_log_raw"), wh.sink_rules(spark, base), folder)
    return routed_changes(store)


def stream_dimension_upsert(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """dimension_upsert on the change feed read as a stream: keyed state upserted per batch, deletes applied."""
    folder = folder or job_folder(spark, "stream_change_pipeline", base)
    store = run_change_pipeline(table_stream(spark, base, "change_log_raw"), wh.sink_rules(spark, base), folder)
    return current_dimensions(store)


def archive_batch(store: BatchState, batch: DataFrame, batch_id: int, path: str,
                  forward: Callable[[DataFrame], None] | None = None) -> None:
    """Add one batch's new records to the day-partitioned archive, then hand them to ``forward``.

    A replayed batch overwrites its own ``batch_id`` partitions only, and
    copies of records archived by earlier batches are skipped.
    """
    records = store.unseen(batch.select("seq", "received_at", "value").dropDuplicates(["seq"]), batch_id)
    rows = records.select(utc_date("received_at").alias("day"), F.lit(batch_id).alias("batch_id"),
                          "seq", "received_at", "value")
    (file_sized(rows).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("day", "batch_id").parquet(path))
    if forward:
        forward(records)
    records.unpersist()


def run_raw_log_archive(stream: DataFrame, folder: str, forward: Callable[[DataFrame], None] | None = None) -> DataFrame:
    """Archive every raw log by arrival day as it arrives; returns the archived records.

    ``forward`` gets each batch of new records with ``seq``, ``received_at`` and ``value``, for example
    :func:`keelson.plans.messaging.forward_logs` with a broker and topic. After a failure it may get a
    batch again.
    """
    store = BatchState(stream.sparkSession, folder)
    path = os.path.join(folder, "archive")
    run_available(stream.writeStream.foreachBatch(lambda b, i: archive_batch(store, b, i, path, forward)),
                  os.path.join(folder, "checkpoint"))
    archived = stream.sparkSession.read.parquet(path)
    return archived.select("day", "seq", "received_at", "value")


def stream_raw_log_archive(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """raw_log_archive as a stream: files partitioned by arrival day, each batch written once."""
    folder = folder or job_folder(spark, "stream_raw_log_archive", base)
    return run_raw_log_archive(table_stream(spark, base, "app_log_raw"), folder)
