"""Keyed messages and raw app logs on their way to broker topics and the archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keelson.functions.timecols import utc_date
from keelson.sources import topics
from keelson.sources.tables import one_per_seq, read_table

PARTITIONS = 4
ARCHIVE_FILE_BYTES = 500 * 1024 * 1024


def keyed_messages(spark: SparkSession, base: str) -> DataFrame:
    return one_per_seq(read_table(spark, base, "keyed_messages"))


def hot_key_partitioning(spark: SparkSession, base: str, partitions: int = PARTITIONS) -> DataFrame:
    """Each message's broker partition: keys containing ``hot_data`` to the last one, others spread."""
    msgs = keyed_messages(spark, base)
    return msgs.select("seq", "msg_key", topics.is_hot("msg_key").alias("hot"),
                       topics.hot_key_partition("msg_key", "seq", partitions).alias("partition"))


def hot_partition_load(spark: SparkSession, base: str, partitions: int = PARTITIONS) -> DataFrame:
    """Messages and distinct keys per assigned partition, showing how hot keys are isolated."""
    assigned = hot_key_partitioning(spark, base, partitions)
    return assigned.groupBy("partition").agg(F.count(F.lit(1)).alias("messages"),
                                             F.count_distinct("msg_key").alias("keys"))


def topic_publish(spark: SparkSession, base: str) -> DataFrame:
    """The messages as published records: ``seq, key, value, timestamp``, one per record."""
    msgs = keyed_messages(spark, base)
    return msgs.select("seq", F.col("msg_key").alias("key"), "value", F.col("sent_at").alias("timestamp"))


def publish_messages(spark: SparkSession, base: str, servers: str, topic: str,
                     partitions: int | None = PARTITIONS) -> None:
    """Publish every keyed message, hot keys isolated on their own partition."""
    msgs = keyed_messages(spark, base)
    partition = topics.hot_key_partition("msg_key", "seq", partitions) if partitions else None
    topics.write_topic(topics.as_records(msgs, "msg_key", "value", "sent_at", partition), servers, topic)


def raw_log_archive(spark: SparkSession, base: str) -> DataFrame:
    """Every raw app log, unparsed, with its UTC arrival day: ``day, seq, received_at, value``."""
    logs = one_per_seq(read_table(spark, base, "app_log_raw"))
    return logs.select(utc_date("received_at").alias("day"), "seq", "received_at", "value")


def file_sized(rows: DataFrame, file_bytes: int = ARCHIVE_FILE_BYTES) -> DataFrame:
    """Deal the rows of every ``day`` out so that each task writes one file of about half of ``file_bytes``.

    A day gets as many files as its values need, by their bytes, and records are spread over
    them by a hash of ``seq``. A large day is therefore written by many tasks, one very long
    record does not make the other files small, and a repeated run writes the same files.
    """
    per_day = rows.groupBy("day").agg(F.ceil(F.sum(F.octet_length("value") + 16) / (file_bytes / 2)).cast("int").alias("_files"))
    files = per_day.withColumn("_before", F.sum("_files").over(Window.orderBy("day")) - F.col("_files")).collect()  # one row a day
    if not files:
        return rows
    plan = F.broadcast(rows.sparkSession.createDataFrame(files, "_day date, _files int, _before long"))
    task = (F.col("_before") + F.pmod(F.xxhash64("seq"), F.col("_files"))).cast("int")
    dealt = rows.join(plan, F.col("day").eqNullSafe(F.col("_day"))).withColumn("_task", task)
    return dealt.repartitionById(sum(row["_files"] for row in files), "_task").select(rows.columns)


def archive_logs(archive: DataFrame, path: str, file_bytes: int = ARCHIVE_FILE_BYTES,
                 mode: str = "errorifexists") -> None:
    """Write the archive partitioned by arrival day, each file below ``file_bytes``.

    With ``mode="overwrite"`` rewriting the same input replaces only its day folders
    (dynamic partition overwrite), so a retried run neither loses nor duplicates records.
    """
    (file_sized(archive, file_bytes).write.mode(mode).option("partitionOverwriteMode", "dynamic")
     .partitionBy("day").parquet(path))


def forward_logs(archive: DataFrame, servers: str, topic: str) -> None:
    """Forward each raw value unchanged to the raw-log topic, keyed by its arrival number."""
    topics.write_topic(topics.as_records(archive, "seq", "value", "received_at"), servers, topic)


TOPIC_PUBLISH_SQL = """
SELECT DISTINCT seq, msg_key AS key, value, sent_at AS timestamp FROM keyed_messages
"""

RAW_LOG_ARCHIVE_SQL = """
SELECT DISTINCT CAST(received_at AT TIME ZONE 'UTC' AS DATE) AS day, seq, received_at, value FROM app_log_raw
"""
