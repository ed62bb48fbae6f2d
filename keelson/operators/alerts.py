"""Rising-level alerts: a per-key timer that fires when a level has not fallen.

Per key, readings are taken in ``(clock, seq)`` order. State is the last
level and at most one pending deadline. A reading at least as high as the
last level (or, when ``first_arms``, the key's first reading) sets the
deadline ``clock + hold`` if none is pending; a lower reading cancels it. A
deadline fires when the clock reaches it, before any reading with the same
clock; pending deadlines fire at the end of the input (or at ``horizon``).

Batch plan, for integral clocks and an integral ``hold``:

1. A fall starts a new *run*; runs are numbered by a running count of falls
   (bucketed scans, so a long history is split across tasks). No deadline
   survives a fall unless it is due by then, so runs are independent.
2. Inside a run, cut time into buckets of ``slots_per_bucket`` times ``hold``. The
   eligible clocks of a bucket are gathered with a partial aggregate. A deadline
   that is pending when a bucket starts is due less than ``hold`` later, so the
   state entering a bucket is one of ``hold`` numbers: how long the next arm has to
   wait (0: a reading may arm at once).
3. Each bucket maps every entry state to an exit state, and these functions
   compose. Only buckets that can leave a deadline pending are folded in order, to
   find the entry state of the buckets after them; all others are entered with 0.
   Each bucket then replays its clocks from its entry state to list its arms.
   Nothing grows with the length of a run beyond one bucket per row.
4. Every arm fires, except that a run's last arm fires only when it is due by
   the next run's first reading (or the run is the key's last).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from keelson.functions.timecols import to_timestamp
from keelson.operators import scan
from keelson.session import cut_lineage

DEFAULT_SLOTS_PER_BUCKET = 4096


def number_runs(rows: DataFrame, keys: list[str], value: str, clock: str, first_arms: bool,
                buckets: int | None = None) -> DataFrame:
    """Per reading: key ``_k``, run number ``_run`` (falls so far), ``clock`` and ``_eligible``.

    One bucketed scan in ``(clock, seq)`` order does both steps: within a
    bucket the previous level comes from ``lag``; a bucket's first row takes
    the last level of the key's previous bucket, and its run number starts
    from the falls of all earlier buckets, both read from a per-bucket
    summary (first level, last level, falls inside the bucket).

    The rows as laid out are kept on disk for summary and scan, which would
    each shuffle and sort them otherwise. The result is written to the checkpoint folder.
    """
    lay = scan.layout(rows, keys, [clock, "seq"], buckets=buckets)
    within = lay.within()
    ordered = F.struct(clock, "seq")
    inner = lay.rows.withColumn("_lag", F.lag(value).over(within)).persist(StorageLevel.DISK_ONLY)
    inner_fall = F.coalesce((F.col(value) < F.col("_lag")).cast("long"), F.lit(0))
    summary = inner.groupBy(scan.KEY, scan.BUCKET).agg(
        F.min_by(value, ordered).alias("_first_v"), F.max_by(value, ordered).alias("_last_v"),
        F.sum(inner_fall).alias("_falls"))
    by_bucket = Window.partitionBy(scan.KEY).orderBy(scan.BUCKET)
    summary = summary.withColumn("_carry_prev", F.lag("_last_v").over(by_bucket))
    boundary = F.coalesce((F.col("_first_v") < F.col("_carry_prev")).cast("long"), F.lit(0))
    summary = summary.withColumn("_carry_falls", F.coalesce(
        F.sum(F.col("_falls") + boundary).over(by_bucket.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    joined = scan.attach(scan.ScanLayout(inner, lay.keys, lay.order),
                         summary.select(scan.KEY, scan.BUCKET, "_carry_prev", "_carry_falls"))
    prev = F.when(F.row_number().over(within) == 1, F.col("_carry_prev")).otherwise(F.col("_lag"))
    joined = joined.withColumn("_prev", prev)
    fall = F.coalesce((F.col(value) < F.col("_prev")).cast("long"), F.lit(0))
    run = F.coalesce(F.col("_carry_falls"), F.lit(0)) + F.sum(fall).over(lay.running())
    eligible = F.col(value) >= F.col("_prev")
    if first_arms:
        eligible = eligible | F.col("_prev").isNull()
    numbered = cut_lineage(joined.select(F.col(scan.KEY).alias("_k"), run.alias("_run"), clock,
                                         F.coalesce(eligible, F.lit(False)).alias("_eligible")))
    inner.unpersist()
    return numbered


def rising_alerts(df: DataFrame, keys: list[str], value: str = "vc", clock: str = "ts", hold: int = 10,
                  first_arms: bool = True, horizon: int | None = None, buckets: int | None = None,
                  slots_per_bucket: int = DEFAULT_SLOTS_PER_BUCKET) -> DataFrame:
    """One row per firing: keys, ``armed_at`` and ``alert_at`` (timestamps from the clock)."""
    rows = df.where(F.col(value).isNotNull()).select("seq", *keys, clock, value)
    numbered = number_runs(rows, keys, value, clock, first_arms, buckets)

    # First clock of every run, and of the run after it.
    runs = numbered.groupBy("_k", "_run").agg(F.min(clock).alias("_first"))
    following = runs.select("_k", (F.col("_run") - 1).alias("_run"), F.col("_first").alias("_next_first"))

    # Eligible clocks of each bucket, and its exit state for every entry state (index = state + 1).
    span = F.lit(hold * slots_per_bucket).cast("bigint")
    at = F.col(clock).cast("bigint")
    start = F.col("_b") * span

    def exit_state(entry: Column) -> Column:
        due = F.aggregate("_clocks", start + entry, lambda due, c: F.when(c >= due, c + hold).otherwise(due))
        return F.greatest(due - start - span, F.lit(0).cast("bigint"))
    states = F.sequence(F.lit(0).cast("bigint"), F.lit(hold - 1).cast("bigint"))
    buckets = cut_lineage(numbered.where("_eligible")
                          .groupBy("_k", "_run", ((at - F.pmod(at, span)) / span).cast("bigint").alias("_b"))
                          .agg(F.array_sort(F.collect_set(at)).alias("_clocks"))
                          .withColumn("_g", F.transform(states, exit_state)))

    # Entry states other than 0: fold the composed functions over the buckets that can leave a deadline pending.
    listed = buckets.where(F.array_max("_g") > 0).groupBy("_k", "_run").agg(
        F.array_sort(F.collect_list(F.struct("_b", "_g"))).alias("_bl"))
    none = F.array().cast("array<struct<_b:bigint,_entry:bigint>>")
    fold_start = F.struct(F.lit(0).cast("bigint").alias("out"), F.lit(None).cast("bigint").alias("next"), none.alias("entries"))

    def carry(acc, x):
        entry = F.when(x["_b"] == acc["next"], acc["out"]).otherwise(F.lit(0).cast("bigint"))
        out, following_b = F.element_at(x["_g"], (entry + 1).cast("int")), x["_b"] + 1
        return F.struct(out.alias("out"), following_b.alias("next"),
                        F.concat(acc["entries"], F.array(F.struct(following_b.alias("_b"), out.alias("_entry")))).alias("entries"))
    entries = listed.select("_k", "_run", F.explode(F.aggregate("_bl", fold_start, carry,
                                                                lambda acc: acc["entries"])).alias("_e"))
    entries = entries.select("_k", "_run", "_e._b", "_e._entry").where("_entry > 0")

    # Replay each bucket from its entry state to list its arms.
    arm_start = F.struct((start + F.coalesce("_entry", F.lit(0))).alias("due"), F.array().cast("array<bigint>").alias("arms"))

    def arm_step(acc, c):
        arms = c >= acc["due"]
        return F.struct(F.when(arms, c + hold).otherwise(acc["due"]).alias("due"),
                        F.when(arms, F.concat(acc["arms"], F.array(c))).otherwise(acc["arms"]).alias("arms"))
    armed = (buckets.join(entries, ["_k", "_run", "_b"], "left")
                    .withColumn("_arms", F.aggregate("_clocks", arm_start, arm_step, lambda acc: acc["arms"]))
                    .select("_k", "_run", "_b", "_arms"))
    last_bucket = F.max(F.when(F.size("_arms") > 0, F.col("_b"))).over(Window.partitionBy("_k", "_run"))
    armed = armed.withColumn("_last_b", last_bucket).join(following, ["_k", "_run"], "left")
    fired = armed.select("_k", "_b", "_last_b", "_next_first", "_arms",
                         F.posexplode("_arms").alias("_pos", "_arm"))
    due = F.col("_arm") + hold
    is_last = (F.col("_b") == F.col("_last_b")) & (F.col("_pos") == F.size("_arms") - 1)
    fires = ~is_last | F.col("_next_first").isNull() | (due <= F.col("_next_first"))
    if horizon is not None:
        fires = fires & (due <= horizon)
    out = fired.where(fires)
    key_cols = [F.col("_k")[k].alias(k) for k in keys]
    return out.select(*key_cols, to_timestamp("_arm").alias("armed_at"), to_timestamp(due).alias("alert_at"))
