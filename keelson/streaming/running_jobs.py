"""Stream forms of the running jobs: the same rows as the batch jobs, with per-key values
kept in state snapshots so they continue across micro-batches and restarts.

Each job is a :class:`RunningJob`: the feed it reads, how records are prepared,
the per-batch step and the state it keeps. ``job.run(stream, folder)`` runs it
over any stream of the feed's rows; ``job(spark, base)`` over the feed table.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keelson.plans.text import words
from keelson.session import job_folder
from keelson.streaming import running as rs
from keelson.streaming.runner import table_stream


def _key_type(stream: DataFrame, keys: list[str]) -> T.DataType:
    if not keys:
        return T.IntegerType()
    return T.StructType([T.StructField(k, stream.schema[k].dataType) for k in keys])


@dataclass
class RunningJob:
    name: str
    table: str
    prepare: Callable[[DataFrame], DataFrame]
    step: Callable[[], rs.Step]
    state: Callable[[DataFrame], T.StructType]
    columns: list[str]
    finish: Callable[[DataFrame], DataFrame] = lambda df: df
    append_only: bool = False

    def run(self, stream: DataFrame, folder: str) -> DataFrame:
        records = self.prepare(stream)
        out = rs.run_keyed(records, folder, self.step(), self.state(records), self.columns, self.append_only)
        return self.finish(out)

    def __call__(self, spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
        folder = folder or job_folder(spark, self.name, base)
        return self.run(table_stream(spark, base, self.table), folder)


def _leveled(cols):
    return lambda s: s.where(F.col("vc").isNotNull()).select(*cols)


def _tokens(stream: DataFrame) -> DataFrame:
    lines = stream.select("seq", "line")
    return words(lines, keep=("seq",)).select("seq", F.col("pos").cast("int").alias("pos"), "word")


def _page_views(stream: DataFrame) -> DataFrame:
    return stream.where(F.col("behavior") == "pv").select("seq", "user_id")


stream_ad_click_running = RunningJob(
    "stream_ad_click_running", "ad_click_log", lambda s: s.select("seq", "province", "ad_id"),
    lambda: rs.running_count_step(["province", "ad_id"], "clicks"),
    lambda r: rs.count_state(_key_type(r, ["province", "ad_id"])), ["seq", "province", "ad_id", "clicks"])

stream_channel_behavior_running = RunningJob(
    "stream_channel_behavior_running", "marketing_log", lambda s: s.select("seq", "channel", "behavior"),
    lambda: rs.running_count_step(["channel", "behavior"], "n"),
    lambda r: rs.count_state(_key_type(r, ["channel", "behavior"])), ["seq", "channel", "behavior", "n"])

stream_running_level_sum = RunningJob(
    "stream_running_level_sum", "sensor_readings", _leveled(["seq", "id", "vc"]),
    lambda: rs.running_sum_step(["id"], "vc", "vc_sum"),
    lambda r: rs.sum_state(_key_type(r, ["id"])), ["seq", "id", "vc", "vc_sum"],
    lambda df: df.withColumn("vc_sum", F.col("vc_sum").cast("bigint")))

stream_running_level_avg = RunningJob(
    "stream_running_level_avg", "sensor_readings", _leveled(["seq", "id", "vc"]),
    lambda: rs.running_sum_step(["id"], "vc", "vc_sum", "readings"),
    lambda r: rs.sum_state(_key_type(r, ["id"])), ["seq", "id", "vc", "vc_sum", "readings"],
    lambda df: df.select("seq", "id", "vc", (F.col("vc_sum") / F.col("readings")).cast("double").alias("avg_vc")))

stream_rolling_level_record = RunningJob(
    "stream_rolling_level_record", "sensor_readings", _leveled(["seq", "id", "ts", "vc"]),
    lambda: rs.first_and_sum_step(["id"], "vc", "vc_sum"),
    lambda r: rs.first_and_sum_state(_key_type(r, ["id"])), ["seq", "id", "ts", "vc_sum"],
    lambda df: df.select("seq", "id", "ts", F.col("vc_sum").cast("bigint").alias("vc")))

stream_level_jump_alerts = RunningJob(
    "stream_level_jump_alerts", "sensor_readings", _leveled(["seq", "id", "ts", "vc"]),
    lambda: rs.previous_value_step(["id"], "vc", "prev_vc"),
    lambda r: rs.last_state(_key_type(r, ["id"]), T.IntegerType()), ["seq", "id", "ts", "prev_vc", "vc"],
    lambda df: df.withColumn("rise", F.col("vc") - F.col("prev_vc")).where(F.col("rise") >= 10))

stream_top_levels_running = RunningJob(
    "stream_top_levels_running", "sensor_readings", _leveled(["seq", "id", "vc"]),
    lambda: rs.running_top_step(["id"], "vc", "top"),
    lambda r: rs.top_state(_key_type(r, ["id"]), T.IntegerType()), ["seq", "id", "vc", "top"])

stream_word_count_running = RunningJob(
    "stream_word_count_running", "text_lines", _tokens,
    lambda: rs.running_count_step(["word"], "n", order=["seq", "pos"], unique=["seq", "pos"]),
    lambda r: rs.count_state(_key_type(r, ["word"])), ["seq", "pos", "word", "n"])

stream_page_view_running = RunningJob(
    "stream_page_view_running", "behavior_log", _page_views,
    lambda: rs.running_count_step([], "pv"), lambda r: rs.count_state(T.IntegerType()), ["seq", "user_id", "pv"])

stream_unique_visitor_running = RunningJob(
    "stream_unique_visitor_running", "behavior_log", _page_views,
    rs.running_visitors_step, lambda r: rs.visitor_state(), ["seq", "user_id", "uv", "first_visit"],
    append_only=True)

stream_first_level_occurrences = RunningJob(
    "stream_first_level_occurrences", "sensor_readings", _leveled(["seq", "id", "ts", "vc"]),
    lambda: rs.first_occurrence_step(["id", "vc"], ["id", "vc", "seq", "ts"]),
    lambda r: rs.seen_state(_key_type(r, ["id", "vc"])), ["id", "vc", "seq", "ts"], append_only=True)

ALL = [stream_ad_click_running, stream_channel_behavior_running, stream_running_level_sum,
       stream_top_levels_running, stream_first_level_occurrences, stream_word_count_running,
       stream_page_view_running, stream_unique_visitor_running, stream_running_level_avg, stream_rolling_level_record,
       stream_level_jump_alerts]
