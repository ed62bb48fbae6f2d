"""First occurrence per key on a stream with Spark's own keyed state (``transformWithStateInPandas``).

Spark's streaming ``dropDuplicates`` keeps an arbitrary row among those of
one micro-batch; here each key keeps the record with the smallest ``seq``.
Per key the state holds the ``seq`` of the kept record, without expiry, in
the RocksDB state store under the query's checkpoint, so a restart neither
repeats nor forgets a key.

Every key touched by a batch costs a state call from Python, so this suits
streams with few keys per batch and low latency needs. For many keys per
batch, :func:`keelson.streaming.running.first_occurrence_step` does the same
with an aggregate and an anti join (the registered stream job uses that:
about 2 s against 9 s for 12,000 keys in one batch, measured locally).
"""

from __future__ import annotations

import os
import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from keelson.streaming.runner import run_available
from keelson.streaming.state import BatchState

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

# Code from this module runs inside Python workers; ship it by value so the workers
# do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class FirstSeen(StatefulProcessor):
    """Emit a key's first record (smallest ``seq``) the first time the key appears."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.kept = handle.getValueState("kept_seq", T.StructType([T.StructField("seq", T.LongType())]))

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        if self.kept.exists():
            return
        first = None
        for chunk in rows:  # one Arrow batch at a time; only the best row is kept
            candidate = chunk.loc[[chunk["seq"].idxmin()]]
            if first is None or candidate["seq"].iloc[0] < first["seq"].iloc[0]:
                first = candidate
        self.kept.update((int(first["seq"].iloc[0]),))
        yield first

    def close(self) -> None:
        pass


def first_seen(stream: DataFrame, keys: list[str], schema: T.StructType) -> DataFrame:
    """The first record per key of ``stream`` (columns as in ``schema``), emitted once per key."""
    return (stream.select(*schema.fieldNames()).groupBy(*keys)
                  .transformWithStateInPandas(FirstSeen(), schema, "Append", "None"))


def first_level_occurrences_stream(stream: DataFrame) -> DataFrame:
    return stream.where("vc IS NOT NULL")


LEVEL_SCHEMA = T.StructType([T.StructField("id", T.StringType()), T.StructField("vc", T.IntegerType()),
                             T.StructField("seq", T.LongType()), T.StructField("ts", T.LongType())])


def run_first_seen(stream: DataFrame, keys: list[str], schema: T.StructType, folder: str) -> DataFrame:
    """Run over the available input; returns every first record emitted so far."""
    spark = stream.sparkSession
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)
    store = BatchState(spark, folder)
    writer = first_seen(stream, keys, schema).writeStream.outputMode("append").foreachBatch(
        lambda batch, batch_id: store.save("out", batch_id, batch))
    run_available(writer, os.path.join(folder, "checkpoint"))
    return store.outputs("out", schema)


def run_first_level_occurrences(stream: DataFrame, folder: str) -> DataFrame:
    """First reading of each (sensor, level) on a sensor stream; seen levels never expire."""
    return run_first_seen(first_level_occurrences_stream(stream), ["id", "vc"], LEVEL_SCHEMA, folder)
