"""Streams that must wait or look things up: detail topics, rules that change, and ticks for silent sensors.

Copies of a record are dropped by Spark's own streaming de-duplication, so a batch looks
up its own records only, however long the stream has run. What a stream still has to
remember is a snapshot per batch (see :class:`keelson.streaming.state.BatchState`), and every
batch writes its output to a folder of its own, so a batch that is repeated changes nothing.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.plans import sensors
from keelson.plans import warehouse as wh
from keelson.session import job_folder
from keelson.sources.tables import read_table
from keelson.streaming.runner import run_available, table_stream
from keelson.streaming.state import BatchState
from keelson.streaming.warehouse_jobs import DEVICES, routed_changes

DETAIL_TOPICS = {wh.START: "dwd_start_log", wh.DISPLAY: "dwd_display_log", wh.PAGE: "dwd_page_log"}


def _schema(spark: SparkSession, columns: str):
    return spark.createDataFrame([], columns).schema


# ---------------------------------------------------------------- rules that change

def run_rule_routing(changes: DataFrame, read_history: Callable[[], DataFrame], folder: str) -> DataFrame:
    """Route change records by rules that are edited while the stream runs; returns all routed records.

    ``changes`` has ``seq``, ``received_at`` and ``value``. ``read_history`` reads the rules with all
    their edits (see :func:`keelson.plans.warehouse.rule_history`) and is called for every batch, after its
    records have arrived. A record is routed by the rule in force when it was received, so an
    edit neither reaches back nor needs a restart, and it doesn't matter how records fall into
    batches. Payloads that are not JSON objects go to a quarantine.
    """
    store = BatchState(changes.sparkSession, folder)

    def route(batch: DataFrame, batch_id: int) -> None:
        parsed = wh.parse_payloads(batch).persist()
        store.save("quarantine", batch_id, parsed.where(~F.col("is_object")).select("seq", "value"))
        wh.write_routed(wh.route_by_history(wh.change_fields(parsed), read_history()), store.path("routed", batch_id), "overwrite")
        parsed.unpersist()

    records = changes.select("seq", "received_at", "value").dropDuplicates(["seq"])
    run_available(records.writeStream.foreachBatch(route), os.path.join(folder, "checkpoint"))
    return routed_changes(store)


def stream_rules_refresh(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """The change feed routed by rules that are edited meanwhile: ``seq, sink_type, sink_table, sink_pk, pk, data``."""
    def read_history() -> DataFrame:
        return wh.rule_history(wh.sink_rules(spark, base), read_table(spark, base, "rule_edits"))

    return run_rule_routing(table_stream(spark, base, "change_log_raw"), read_history,
                            folder or job_folder(spark, "stream_rules_refresh", base))


# ---------------------------------------------------------------- detail topics

def run_detail_feed(messages: DataFrame, folder: str, partitions: int, ended: bool = True,
                    publish: Callable[[DataFrame], None] | None = None) -> DataFrame:
    """Repair and split log messages and publish them to one topic per kind of record.

    ``messages`` has ``partition``, ``offset``, ``seq`` and ``value``, as from
    :func:`keelson.sources.topics.numbered`. ``seq`` rises with the offset within a partition, copies aside,
    but partitions are read at different paces. A device's first flag is only known when no
    earlier message can follow, so a message waits until all ``partitions`` have been read past
    it. A partition without messages holds back the others until the feed has ``ended``;
    then all that wait are published. Say ``ended=False`` if more will come.

    Returns every record published so far: ``topic``, ``seq``, ``pos`` and ``value``. ``publish``
    is called with each batch of them, for example to hand them to a broker; after a failure
    it may get the same batch again.
    """
    spark = messages.sparkSession
    store = BatchState(spark, folder)
    waiting = _schema(spark, "seq long, value string")
    reached = _schema(spark, "partition int, offset long, seq long")
    columns = ["topic", "seq", "pos", "value"]

    def details(ready: DataFrame, batch_id: int) -> tuple[DataFrame, DataFrame]:
        """Detail records of messages that nothing earlier can follow, and the devices they are the first of."""
        seen = store.load_before("devices", batch_id, DEVICES)
        objects = wh.parse_payloads(ready).where("is_object")
        split = wh.split_app_logs(wh.repair_new_flag(objects, seen))
        topic = F.create_map(*(F.lit(x) for pair in DETAIL_TOPICS.items() for x in pair))[F.col("route")]
        return (split.select(topic.alias("topic"), "seq", "pos", F.col("record").alias("value")),
                wh.first_flags(objects).select("mid").join(seen, "mid", "left_anti"))

    def send(name: str, batch_id: int, records: DataFrame) -> None:
        store.save(name, batch_id, records)
        if publish:
            publish(spark.read.schema(records.schema).parquet(store.path(name, batch_id)))

    def run(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        now = store.load("reached", batch_id, reached).unionByName(
            batch.select(F.col("partition").cast("int"), F.col("offset").cast("long"), "seq")).groupBy("partition").agg(
            F.max("offset").alias("offset"), F.max("seq").alias("seq"))
        store.replace("reached", batch_id, now)
        line = spark.read.schema(reached).parquet(store.path("reached", batch_id)).agg(
            F.count("*").alias("n"), F.min("seq").alias("seq")).first()
        passed = F.lit(line["n"] >= partitions) & (F.col("seq") <= F.lit(line["seq"]))

        both = store.load("waiting", batch_id, waiting).unionByName(batch.select("seq", "value")).persist()
        ready = both.where(passed).persist()
        store.replace("waiting", batch_id, both.where(~passed))
        store.save("quarantine", batch_id, wh.parse_payloads(ready).where(~F.col("is_object")).select("seq", "value"))
        records, devices = details(ready, batch_id)
        send("published", batch_id, records)
        store.save("devices", batch_id, devices)
        for frame in (ready, both, batch):
            frame.unpersist()

    unique = messages.select("partition", "offset", "seq", "value").dropDuplicates(["seq"])
    run_available(unique.writeStream.foreachBatch(run), os.path.join(folder, "checkpoint"))

    schema = _schema(spark, "topic string, seq long, pos int, value string")
    last = store.last_batch("waiting")
    if not ended or last is None:
        return store.outputs("published", schema)
    rest = store.load("waiting", last + 1, waiting)
    send("published_at_end", 0, details(rest, last + 1)[0])
    store.save("quarantine_at_end", 0, wh.parse_payloads(rest).where(~F.col("is_object")).select("seq", "value"))
    return store.outputs("published", schema).unionByName(store.outputs("published_at_end", schema)).select(columns)


# ---------------------------------------------------------------- ticks

def run_heartbeats(readings: DataFrame, folder: str, tail: int = 10, ended: bool = True) -> DataFrame:
    """A tick per second and sensor as the clock shared by all sensors passes it: ``id``, ``tick_at``.

    A sensor ticks from the second after its first reading until ``tail`` seconds after its last. The clock
    is the latest reading of any sensor, so a sensor that has fallen silent goes on ticking
    while others report. A late reading adds the ticks it leads to, also those behind
    the clock. Ticks ahead of the clock are given out when the feed has ``ended``; say
    ``ended=False`` if more will come.

    Only the span of each sensor is remembered: what has been given out is the part of its
    span up to the clock, so no tick is given out twice. Copies of a reading change nothing.
    """
    spark = readings.sparkSession
    store = BatchState(spark, folder)
    spans = _schema(spark, "id string, first long, last long")
    clocks = _schema(spark, "clock long")

    def added(before: DataFrame, after: DataFrame, old_clock, new_clock) -> DataFrame:
        """Ticks of ``after`` up to the new clock that ``before`` did not have up to the old one."""
        old = before.select("id", F.col("first").alias("_first"), F.least("last", F.lit(old_clock).cast("long")).alias("_last"))
        both = after.withColumn("last", F.least("last", F.lit(new_clock).cast("long"))).join(old, "id", "left")
        none = F.col("_first").isNull() | (F.col("_last") < F.col("_first"))
        ahead = F.when(none, F.struct("first", "last")).otherwise(F.struct("first", (F.col("_first") - 1).alias("last")))
        behind = F.when(~none, F.struct((F.col("_last") + 1).alias("first"), "last"))
        parts = both.select("id", F.explode(F.array_compact(F.array(ahead, behind))).alias("part")).where("part.first <= part.last")
        return sensors.ticks(parts.select("id", F.col("part.first").alias("_from"), F.col("part.last").alias("_until")))

    def clock_after(batch_id: int) -> int | None:
        return store.load("clock", batch_id + 1, clocks).agg(F.max("clock")).first()[0]

    def run(batch: DataFrame, batch_id: int) -> None:
        before = store.load("spans", batch_id, spans)
        new = batch.groupBy("id").agg((F.min("ts") + 1).alias("first"), (F.max("ts") + tail).alias("last"))
        store.replace("spans", batch_id, before.unionByName(new).groupBy("id").agg(
            F.min("first").alias("first"), F.max("last").alias("last")))
        after = spark.read.schema(spans).parquet(store.path("spans", batch_id))
        store.replace("clock", batch_id, after.agg((F.max("last") - tail).alias("clock")))
        old_clock = clock_after(batch_id - 1) if batch_id else None
        store.save("ticks", batch_id, added(before, after, -1 << 62 if old_clock is None else old_clock, clock_after(batch_id)))

    run_available(readings.select("id", "ts").writeStream.foreachBatch(run), os.path.join(folder, "checkpoint"))
    schema = _schema(spark, "id string, tick_at timestamp")
    last = store.last_batch("spans")
    if not ended or last is None:
        return store.outputs("ticks", schema)
    known = store.load("spans", last + 1, spans)
    store.save("ticks_at_end", 0, added(known, known, clock_after(last), 1 << 62))
    return store.outputs("ticks", schema).unionByName(store.outputs("ticks_at_end", schema))


def stream_reading_heartbeats(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """reading_heartbeats on the sensor feed read as a stream."""
    return run_heartbeats(table_stream(spark, base, "sensor_readings"),
                          folder or job_folder(spark, "stream_reading_heartbeats", base))
