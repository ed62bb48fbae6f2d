"""Running values per key on a stream, kept across micro-batches and restarts.

Each micro-batch is processed with the same bucketed scans as the batch jobs;
the values carried in from earlier batches come from a per-key state snapshot
written by the previous batch (see :class:`keelson.streaming.state.BatchState`).
A record is a copy, and skipped, only if an earlier batch had its ``seq``. Records
count in ``seq`` order within a batch and batch after batch, so one that arrives late
continues from the values reached by then and no record is lost.

A step is a function ``step(records, state) -> (output, new_state)`` over the
batch's new records and the per-key state; the helpers below build the steps
for counts, sums and means, top-k lists, first occurrences and distinct users.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keelson.operators import scan
from keelson.streaming.runner import run_available
from keelson.streaming.state import BatchState

Step = Callable[[DataFrame, DataFrame], tuple[DataFrame, DataFrame]]


def _key(keys: list[str]):
    return scan.key_column(keys).alias("_k")


def run_keyed(stream: DataFrame, folder: str, step: Step, state_schema: T.StructType,
              columns: list[str], append_only: bool = False) -> DataFrame:
    """Run ``step`` over every micro-batch of ``stream``; returns all batches' output rows.

    With ``append_only`` the state is a growing set: ``step`` receives every
    earlier batch's additions and returns only this batch's additions.
    """
    spark = stream.sparkSession
    store = BatchState(spark, folder)

    def batch_fn(batch: DataFrame, batch_id: int) -> None:
        records = store.unseen(batch, batch_id)
        if append_only:
            state = store.load_before("state", batch_id, state_schema)
        else:
            state = store.load("state", batch_id, state_schema)
        out, new_state = step(records, state)
        store.save("out", batch_id, out.select(*columns))
        store.save("state", batch_id, new_state)
        records.unpersist()

    run_available(stream.writeStream.foreachBatch(batch_fn), os.path.join(folder, "checkpoint"))
    return spark.read.parquet(os.path.join(folder, "out")).select(*columns)


def count_state(key_type: T.DataType) -> T.StructType:
    return T.StructType([T.StructField("_k", key_type), T.StructField("_n", T.LongType())])


def running_count_step(keys: list[str], out: str, order: list[str] | None = None,
                       unique: list[str] | None = None) -> Step:
    """Running record count per key, continuing from the carried per-key count."""
    order = order or ["seq"]

    def step(records: DataFrame, state: DataFrame):
        counted = scan.running_count(records, keys, order, out=out, unique=unique).withColumn("_k", _key(keys))
        carried = counted.join(state, ["_k"], "left")
        output = carried.withColumn(out, F.col(out) + F.coalesce("_n", F.lit(0))).drop("_n")
        batch_counts = counted.groupBy("_k").agg(F.count(F.lit(1)).alias("_n"))
        new_state = state.unionByName(batch_counts).groupBy("_k").agg(F.sum("_n").alias("_n"))
        return output.drop("_k"), new_state

    return step


def sum_state(key_type: T.DataType) -> T.StructType:
    return T.StructType([T.StructField("_k", key_type), T.StructField("_s", T.LongType()),
                         T.StructField("_n", T.LongType())])


def running_sum_step(keys: list[str], value: str, out: str, count_out: str | None = None) -> Step:
    """Running sum (and count) of ``value`` per key, continuing from the carried totals."""

    def step(records: DataFrame, state: DataFrame):
        summed = scan.running_sum(records, keys, ["seq"], value, out, count_out=count_out or "_cnt") \
            .withColumn("_k", _key(keys))
        carried = summed.join(state, ["_k"], "left")
        output = (carried.withColumn(out, F.col(out) + F.coalesce("_s", F.lit(0)))
                         .withColumn(count_out or "_cnt", F.col(count_out or "_cnt") + F.coalesce("_n", F.lit(0)))
                         .drop("_s", "_n"))
        batch = summed.groupBy("_k").agg(F.sum(value).cast("long").alias("_s"), F.count(F.lit(1)).alias("_n"))
        new_state = state.unionByName(batch).groupBy("_k").agg(F.sum("_s").alias("_s"), F.sum("_n").alias("_n"))
        return output.drop("_k"), new_state

    return step


def first_and_sum_state(key_type: T.DataType) -> T.StructType:
    return sum_state(key_type).add("_first_ts", T.LongType())


def first_and_sum_step(keys: list[str], value: str, out: str) -> Step:
    """Running sum of ``value`` on every record, with the ``ts`` of the key's first record ever."""
    sums = running_sum_step(keys, value, out)

    def step(records: DataFrame, state: DataFrame):
        summed, totals = sums(records, state.drop("_first_ts"))
        firsts = records.groupBy(_key(keys)).agg(F.min_by("ts", "seq").alias("_new_ts")).join(
            state.select("_k", "_first_ts"), ["_k"], "full_outer").select("_k", F.coalesce("_first_ts", "_new_ts").alias("_first_ts"))
        output = summed.withColumn("_k", _key(keys)).join(firsts, ["_k"]).withColumn("ts", F.col("_first_ts"))
        return output.drop("_k", "_first_ts"), totals.join(firsts, ["_k"])

    return step


def last_state(key_type: T.DataType, value_type: T.DataType) -> T.StructType:
    return T.StructType([T.StructField("_k", key_type), T.StructField("_last", value_type)])


def previous_value_step(keys: list[str], value: str, out: str) -> Step:
    """``value`` of the key's previous record, which may lie in any earlier batch. ``value`` must not be null."""

    def step(records: DataFrame, state: DataFrame):
        within = scan.previous_value(records, keys, ["seq"], value, out).withColumn("_k", _key(keys))
        output = within.join(state, ["_k"], "left").withColumn(out, F.coalesce(out, "_last")).drop("_k", "_last")
        newest = records.groupBy(_key(keys)).agg(F.max_by(value, "seq").alias("_new"))
        return output, newest.join(state, ["_k"], "full_outer").select("_k", F.coalesce("_new", "_last").alias("_last"))

    return step


def top_state(key_type: T.DataType, value_type: T.DataType) -> T.StructType:
    return T.StructType([T.StructField("_k", key_type), T.StructField("_top", T.ArrayType(value_type))])


def running_top_step(keys: list[str], value: str, out: str, k: int = 3) -> Step:
    """Running top-k per key, merged with the carried top-k of earlier batches."""

    def step(records: DataFrame, state: DataFrame):
        ranked = scan.running_top(records, keys, ["seq"], value, out, k=k).withColumn("_k", _key(keys))
        carried = ranked.join(state, ["_k"], "left")
        merged = F.slice(F.sort_array(F.concat(F.coalesce("_top", F.array().cast(ranked.schema[out].dataType)),
                                               F.col(out)), asc=False), 1, k)
        output = carried.withColumn(out, merged).drop("_top")
        last = output.groupBy("_k").agg(F.max_by(out, "seq").alias("_new"))
        new_state = (state.join(last, ["_k"], "full_outer")
                          .select("_k", F.coalesce("_new", "_top").alias("_top")))
        return output.drop("_k"), new_state

    return step


def seen_state(key_type: T.DataType) -> T.StructType:
    return T.StructType([T.StructField("_k", key_type)])


def first_occurrence_step(keys: list[str], columns: list[str]) -> Step:
    """Keep the first record (smallest ``seq``) per key; keys seen in earlier batches give no row.

    Append-only state: returns the keys first seen in this batch. The batch's
    first record per key comes from a partial aggregate, and earlier keys are
    removed with an anti join against the state.
    """

    def step(records: DataFrame, state: DataFrame):
        rest = [c for c in columns if c not in keys and c != "seq"]
        firsts = records.groupBy(_key(keys)).agg(F.min(F.struct("seq", *rest)).alias("_f"))
        fresh = firsts.join(state, ["_k"], "left_anti")
        output = fresh.select(*[F.col("_k")[c].alias(c) for c in keys], "_f.*")
        return output, fresh.select("_k")

    return step


def visitor_state() -> T.StructType:
    return T.StructType([T.StructField("user_id", T.LongType())])


def running_visitors_step() -> Step:
    """Running distinct-visitor count: users seen in earlier batches are not first visits.

    Append-only state: returns the users first seen in this batch.
    """

    def step(records: DataFrame, state: DataFrame):
        users = state
        firsts = records.groupBy("user_id").agg(F.min("seq").alias("seq"))
        new_users = firsts.join(users, ["user_id"], "left_anti")
        flagged = (records.join(new_users.select("seq", F.lit(True).alias("first_visit")), ["seq"], "left")
                          .withColumn("first_visit", F.coalesce("first_visit", F.lit(False)))
                          .withColumn("_new", F.col("first_visit").cast("long")))
        counted = scan.running_sum(flagged, [], ["seq"], "_new", "uv")
        known = users.count()
        output = counted.withColumn("uv", F.col("uv") + F.lit(known))
        return output, new_users.select("user_id")

    return step
