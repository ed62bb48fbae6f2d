"""Broker topics: reading and writing Kafka records, and hot-key partition routing.

The Kafka connector jar is a deployment dependency; these functions build
the Kafka-shaped records (``key``, ``value``, ``timestamp``, ``partition``)
with built-in expressions and hand them to Spark's ``kafka`` source and sink.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Producer settings for publishing (Kafka producer option names and values):
# lz4 compression, 10 retries, 32 KiB batches, 100 ms linger, 32 MiB buffer.
PRODUCER_OPTIONS = {
    "kafka.compression.type": "lz4",
    "kafka.retries": "10",
    "kafka.batch.size": "32768",
    "kafka.linger.ms": "100",
    "kafka.buffer.memory": "33554432",
}

HOT_MARKER = "hot_data"


def read_topic(spark: SparkSession, servers: str, topic: str, starting_offsets: str = "earliest",
               group_prefix: str | None = None, streaming: bool = True) -> DataFrame:
    """A topic as ``key, value`` strings plus ``partition``, ``offset`` and ``timestamp``."""
    reader = spark.readStream if streaming else spark.read
    reader = (reader.format("kafka").option("kafka.bootstrap.servers", servers)
              .option("subscribe", topic).option("startingOffsets", starting_offsets))
    if group_prefix:
        reader = reader.option("groupIdPrefix", group_prefix)
    return reader.load().select(F.col("key").cast("string"), F.col("value").cast("string"),
                                "partition", "offset", "timestamp")


def producer_options(servers: str, topic: str | None = None, extra: dict[str, str] | None = None) -> dict[str, str]:
    """Options of the Kafka sink. Without ``topic``, each record names its own in a column ``topic``."""
    options = {"kafka.bootstrap.servers": servers, **({"topic": topic} if topic else {}), **PRODUCER_OPTIONS}
    options.update(extra or {})
    return options


def numbered(messages: DataFrame) -> DataFrame:
    """Topic records as log messages: ``partition``, ``offset``, ``seq`` (the record's key) and ``value``."""
    return messages.select("partition", "offset", F.col("key").try_cast("long").alias("seq"), "value")


def as_records(df: DataFrame, key: str | Column | None, value: str | Column,
               timestamp: str | Column | None = None, partition: str | Column | None = None) -> DataFrame:
    """Shape rows as Kafka records: string ``key`` and ``value``, optional ``timestamp`` and ``partition``."""
    def col(c):
        return F.col(c) if isinstance(c, str) else c
    cols = [(col(key).cast("string") if key is not None else F.lit(None).cast("string")).alias("key"),
            col(value).cast("string").alias("value")]
    if timestamp is not None:
        cols.append(col(timestamp).cast("timestamp").alias("timestamp"))
    if partition is not None:
        cols.append(col(partition).cast("int").alias("partition"))
    return df.select(*cols)


def write_topic(records: DataFrame, servers: str, topic: str | None = None, checkpoint: str | None = None,
                extra: dict[str, str] | None = None):
    """Publish Kafka-shaped records with the producer settings above (batch or stream)."""
    options = producer_options(servers, topic, extra)
    if records.isStreaming:
        return records.writeStream.format("kafka").options(**options).option("checkpointLocation", checkpoint).start()
    records.write.format("kafka").options(**options).save()
    return None


def is_hot(key: str | Column, marker: str = HOT_MARKER) -> Column:
    """True when the key contains ``marker`` (case-sensitive); a null key is not hot."""
    key = F.col(key) if isinstance(key, str) else key
    return F.coalesce(key.contains(marker), F.lit(False))


def hot_key_partition(key: str | Column, row_id: str | Column, partitions: int,
                      marker: str = HOT_MARKER) -> Column:
    """Broker partition: hot keys go to the last partition, others spread over the rest.

    The spread uses a hash of ``row_id``, so a rerun assigns the same
    partition; with a single partition every message goes to 0.
    """
    row_id = F.col(row_id) if isinstance(row_id, str) else row_id
    if partitions <= 1:
        return F.lit(0)
    spread = F.pmod(F.xxhash64(row_id), F.lit(partitions - 1))
    return F.when(is_hot(key, marker), F.lit(partitions - 1)).otherwise(spread).cast("int")
