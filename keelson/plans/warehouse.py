"""First warehouse layer: raw app logs and database change records into detail records.

App logs (``app_log_raw``): each value should be one JSON object. Payloads
that are not JSON objects are rejected to a quarantine. The new-visitor flag
is repaired per device, then each record goes to exactly one route, in
order: ``start`` (a non-empty ``start`` field), ``display`` (one row per
element of a non-empty ``displays`` array) or ``page``.

Change records (``change_log_raw``): kept when their ``data`` field is
non-empty JSON text, routed by ``(table, type)`` to the sink a rule names,
and applied to dimension tables keyed by primary key.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.functions import jsonfields as js
from keelson.functions.timecols import MILLISECOND, tumbling_bounds, tumbling_start, utc_date_of_epoch
from keelson.operators.joins import join_small
from keelson.sources.tables import one_per_seq, read_table

HOUR_MS = 3600 * 1000
START, DISPLAY, PAGE = "start", "display", "page"


# ---------------------------------------------------------------- app logs

def parsed_app_logs(spark: SparkSession, base: str) -> DataFrame:
    """One row per record: ``seq``, ``value``, the parsed variant ``v`` and ``is_object``."""
    logs = one_per_seq(read_table(spark, base, "app_log_raw").select("seq", "value"))
    return parse_payloads(logs)


def parse_payloads(logs: DataFrame) -> DataFrame:
    """Add the parsed payload ``v`` and whether it ``is_object``; of a repeated key, the last value counts.

    The payload is generated as a row, one for one: filters and fields then use the parsed
    value, where a plain column would be parsed again for each of them.
    """
    logs.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")  # otherwise such payloads are malformed
    return logs.select("*", F.explode(F.array(js.parse("value"))).alias("v")).withColumn("is_object", js.is_object(F.col("v")))


def is_string_one(v: Column, path: str) -> Column:
    value = F.try_variant_get(v, path, "variant")
    return F.coalesce((F.schema_of_variant(value) == "STRING")
                      & (F.try_variant_get(v, path, "string") == "1"), F.lit(False))


def first_flags(objects: DataFrame) -> DataFrame:
    """Per device, the ``seq`` of its first record whose ``is_new`` is exactly ``"1"``."""
    rows = objects.select("seq", js.field_text(F.col("v"), "$.common.mid").alias("mid"),
                          is_string_one(F.col("v"), "$.common.is_new").alias("_one"))
    return rows.where(F.col("_one") & F.col("mid").isNotNull()).groupBy("mid").agg(F.min("seq").alias("seq"))


def repair_new_flag(objects: DataFrame, seen: DataFrame | None = None) -> DataFrame:
    """Keep only each device's first ``is_new = "1"`` (in ``seq`` order); later ones become ``"0"``.

    The first flagged record per device is found with an aggregate (partial
    per task, so one chatty device does not concentrate raw rows) and joined
    back on ``seq``, which is unique per record. Records without ``mid`` and
    other flag values pass unchanged. ``seen`` lists devices (``mid``) that
    kept their flag in earlier input, as a stream keeps in its state.

    Adds ``mid``, ``is_new`` (repaired) and ``repaired`` (true when the flag was rewritten).
    """
    rows = (objects.withColumn("mid", js.field_text(F.col("v"), "$.common.mid"))
                   .withColumn("_flag_one", is_string_one(F.col("v"), "$.common.is_new")))
    firsts = first_flags(objects)
    if seen is not None:
        firsts = firsts.join(seen.select("mid"), ["mid"], "left_anti")
    firsts = firsts.select("seq", F.lit(True).alias("_first_flag"))
    joined = rows.join(firsts, ["seq"], "left")
    repaired = F.col("_flag_one") & F.col("mid").isNotNull() & F.col("_first_flag").isNull()
    original = js.field_text(F.col("v"), "$.common.is_new")
    return (joined.withColumn("repaired", repaired)
                  .withColumn("is_new", F.when(repaired, F.lit("0")).otherwise(original))
                  .drop("_flag_one", "_first_flag"))


def _with_field(obj: Column, key: str, value: Column) -> Column:
    """A ``map<string, variant>`` with ``key`` replaced by the variant ``value`` (removed when null)."""
    kept = F.map_filter(obj, lambda k, _: k != F.lit(key))
    return F.when(value.isNull(), kept).otherwise(F.map_concat(kept, F.create_map(F.lit(key), value)))


def _repaired_record(v: Column) -> Column:
    """The record's JSON text with ``common.is_new`` set to ``"0"``, every other field kept."""
    common = F.try_variant_get(v, "$.common", "map<string,variant>")
    new_common = F.parse_json(F.to_json(_with_field(common, "is_new", F.parse_json(F.lit('"0"')))))
    return F.to_json(_with_field(js.as_object(v), "common", new_common))


def split_app_logs(repaired: DataFrame) -> DataFrame:
    """Route each repaired record and shape its detail rows.

    Output: ``route, seq, pos, mid, is_new, page_id, record`` where ``record``
    is the detail JSON object: the whole record for start and page routes,
    and for display rows the element's fields with ``page_id`` set to the
    parent's ``page.page_id`` (absent when that is null).
    """
    v = F.col("v")
    displays = F.try_variant_get(v, "$.displays", "array<variant>")
    has_displays = F.coalesce(F.size(displays) > 0, F.lit(False))
    route = (F.when(js.non_empty_text(v, "$.start"), F.lit(START))
              .when(has_displays, F.lit(DISPLAY))
              .otherwise(F.lit(PAGE)))
    rows = repaired.withColumn("route", route)
    items = F.when(F.col("route") == DISPLAY, displays).otherwise(F.array(F.lit(None).cast("variant")))
    rows = rows.select("*", F.posexplode(items).alias("_pos", "_elem"))
    parent_page = F.try_variant_get(v, "$.page.page_id", "variant")
    parent_page = F.when(F.is_variant_null(parent_page), F.lit(None).cast("variant")).otherwise(parent_page)
    element = F.try_variant_get(F.col("_elem"), "$", "map<string,variant>")
    display_record = F.to_json(_with_field(element, "page_id", parent_page))
    whole_record = F.when(F.col("repaired"), _repaired_record(v)).otherwise(F.col("value"))
    record = F.when(F.col("route") == DISPLAY, display_record).otherwise(whole_record)
    return rows.select("route", "seq", F.when(F.col("route") == DISPLAY, F.col("_pos")).cast("int").alias("pos"),
                       "mid", "is_new", js.field_text(v, "$.page.page_id").alias("page_id"),
                       record.alias("record"), "v", "_elem")


def detail_records(spark: SparkSession, base: str) -> DataFrame:
    """Repaired and routed app-log detail rows, with the parsed record ``v`` and element ``_elem``."""
    parsed = parsed_app_logs(spark, base)
    return split_app_logs(repair_new_flag(parsed.where("is_object")))


def routed_records(spark: SparkSession, base: str) -> DataFrame:
    """As :func:`detail_records` with the new-visitor flag as sent, for jobs that do not read it."""
    v = F.col("v")
    objects = parsed_app_logs(spark, base).where("is_object")
    return split_app_logs(objects.select("*", js.field_text(v, "$.common.mid").alias("mid"),
                                         js.field_text(v, "$.common.is_new").alias("is_new"),
                                         F.lit(False).alias("repaired")))


def app_log_split(spark: SparkSession, base: str) -> DataFrame:
    """Repaired app logs split into start, display and page detail rows."""
    return detail_records(spark, base).drop("v", "_elem")


def rejected_app_logs(spark: SparkSession, base: str) -> DataFrame:
    """Payloads that are not JSON objects, unchanged, for the quarantine output."""
    return parsed_app_logs(spark, base).where(~F.col("is_object")).select("seq", "value")


def write_app_log_routes(details: DataFrame, rejected: DataFrame, target: str, mode: str = "errorifexists") -> dict:
    """Write start, display and page records to three outputs and rejects to a quarantine."""
    details = details.persist()
    paths = {}
    try:
        for route in (START, DISPLAY, PAGE):
            paths[route] = os.path.join(target, route)
            details.where(F.col("route") == route).drop("route").write.mode(mode).parquet(paths[route])
    finally:
        details.unpersist()
    paths["quarantine"] = os.path.join(target, "quarantine")
    rejected.write.mode(mode).parquet(paths["quarantine"])
    return paths


def device_first_visit(spark: SparkSession, base: str) -> DataFrame:
    """Each device's first-visit date: the UTC date of its first record flagged ``is_new = "1"``."""
    objects = parsed_app_logs(spark, base).where("is_object")
    v = F.col("v")
    flagged = objects.where(is_string_one(v, "$.common.is_new")).select(
        js.field_text(v, "$.common.mid").alias("mid"), "seq", js.epoch_field(v, "$.ts").alias("ts"))
    first = flagged.where(F.col("mid").isNotNull()).groupBy("mid").agg(F.min(F.struct("seq", "ts")).alias("_f"))
    return first.select("mid", F.col("_f.seq").alias("first_seq"),
                        utc_date_of_epoch(F.col("_f.ts"), MILLISECOND).alias("first_date"))


def daily_new_devices(spark: SparkSession, base: str) -> DataFrame:
    """Launches per UTC day that still carry ``is_new = "1"`` after repair (distinct devices).

    Repair leaves the flag on a device's first flagged record only, so that record alone decides.
    """
    v = F.col("v")
    flagged = parsed_app_logs(spark, base).where(F.col("is_object") & is_string_one(v, "$.common.is_new")).select(
        "seq", js.field_text(v, "$.common.mid").alias("mid"), js.non_empty_text(v, "$.start").alias("launch"),
        js.epoch_field(v, "$.ts").alias("ts"))
    first = flagged.where(F.col("mid").isNotNull()).groupBy("mid").agg(
        F.min(F.struct("seq", "launch", "ts")).alias("_f")).select("_f.*")
    return first.where(F.col("launch") & F.col("ts").isNotNull()).groupBy(
        utc_date_of_epoch("ts", MILLISECOND).alias("day")).agg(F.count(F.lit(1)).alias("new_devices"))


def page_display_counts(spark: SparkSession, base: str) -> DataFrame:
    """Display exposures per (page, displayed item)."""
    details = routed_records(spark, base).where(F.col("route") == DISPLAY)
    item = js.field_text(F.col("_elem"), "$.item")
    return details.groupBy("page_id", item.alias("item")).agg(F.count(F.lit(1)).alias("displays"))


def page_log_hourly_counts(spark: SparkSession, base: str) -> DataFrame:
    """Page-route records per (page, UTC event hour); records without a numeric ``ts`` are left out."""
    pages = routed_records(spark, base).where(F.col("route") == PAGE)
    timed = pages.select("page_id", js.epoch_field(F.col("v"), "$.ts").alias("ts")).where(F.col("ts").isNotNull())
    counts = timed.groupBy("page_id", tumbling_start("ts", HOUR_MS).alias("_start")).agg(
        F.count(F.lit(1)).alias("views"))
    return counts.select("page_id", *tumbling_bounds("_start", HOUR_MS, MILLISECOND), "views")


# ---------------------------------------------------------------- change records

def parsed_changes(spark: SparkSession, base: str) -> DataFrame:
    """Change records that are JSON objects, with ``table_name``, ``op_type``, ``kept`` and ``data``."""
    return change_fields(parse_payloads(one_per_seq(read_table(spark, base, "change_log_raw").select("seq", "value"))))


def change_fields(parsed: DataFrame) -> DataFrame:
    """The JSON objects among parsed change records, with ``table_name``, ``op_type``, ``kept`` and ``data``."""
    v = F.col("v")
    return (parsed.where("is_object")
                   .withColumn("table_name", js.field_text(v, "$.table"))
                   .withColumn("op_type", js.field_text(v, "$.type"))
                   .withColumn("kept", js.non_empty_text(v, "$.data"))
                   .withColumn("data", js.field_json(v, "$.data")))


def change_log_filter(spark: SparkSession, base: str) -> DataFrame:
    """Change records whose ``data`` is non-empty JSON text (``{}`` and ``[]`` included)."""
    kept = parsed_changes(spark, base).where("kept")
    return kept.select("seq", "table_name", "op_type", "data", "value")


def rejected_changes(spark: SparkSession, base: str) -> DataFrame:
    changes = parse_payloads(one_per_seq(read_table(spark, base, "change_log_raw").select("seq", "value")))
    return changes.where(~F.col("is_object")).select("seq", "value")


def change_counts_by_table(spark: SparkSession, base: str) -> DataFrame:
    """Change records per (table, operation), and how many of them carry data."""
    changes = parsed_changes(spark, base)
    return changes.groupBy("table_name", "op_type").agg(
        F.count(F.lit(1)).alias("changes"), F.count_if("kept").alias("with_data"))


def sink_rules(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "sink_rules")


def _object_changes(changes: DataFrame) -> DataFrame:
    """Kept changes whose data is a JSON object, with its fields as ``_data``."""
    data = F.try_variant_get(F.col("v"), "$.data", "map<string,variant>")
    return changes.where(F.col("kept")).withColumn("_data", data).where(F.col("_data").isNotNull())


def _cut_to_rule(matched: DataFrame) -> DataFrame:
    """Keep the fields that each change's rule names.

    ``data`` keeps only the fields in ``sink_columns`` (split on commas, white space
    trimmed); ``pk`` is the text of the field named by ``sink_pk``.
    """
    columns = F.transform(F.split("sink_columns", ","), lambda c: F.regexp_replace(c, r"^\s+|\s+$", ""))
    kept = F.map_filter("_data", lambda k, _: F.array_contains(columns, k))
    pk_value = F.try_element_at("_data", F.col("sink_pk"))
    pk = F.when(F.col("sink_pk").isNotNull(), F.try_variant_get(pk_value, "$", "string"))
    return matched.select("seq", "op_type", "sink_type", "sink_table", "sink_pk", pk.alias("pk"),
                          F.to_json(kept).alias("data"))


def route_changes(changes: DataFrame, rules: DataFrame) -> DataFrame:
    """Match kept object-valued changes to the rule for their exact (table, type) and project its columns.

    The rule table is broadcast if it is small.
    """
    rules = rules.select(F.col("source_table").alias("table_name"), F.col("operate_type").alias("op_type"),
                         "sink_type", "sink_table", "sink_columns", "sink_pk")
    return _cut_to_rule(join_small(_object_changes(changes), rules, ["table_name", "op_type"], "inner"))


def rule_history(rules: DataFrame, edits: DataFrame) -> DataFrame:
    """Every version of every rule: one row per (table, type) with its ``versions`` in the order they came into force.

    ``rules`` are those at the start. Each edit sets the whole rule, or removes it, from its
    ``edited_at`` on; of edits at the same time the one with the larger ``seq`` is later.
    """
    # Versions sort by time, then number; the one at the start has neither and comes first.
    def versions(rows: DataFrame, since, seq, removed) -> DataFrame:
        version = F.struct(since.cast("timestamp").alias("since"), seq.cast("long").alias("seq"), removed.alias("removed"),
                           "sink_type", "sink_table", "sink_columns", "sink_pk")
        return rows.select(F.col("source_table").alias("table_name"), F.col("operate_type").alias("op_type"),
                           version.alias("version"))

    both = versions(rules, F.lit(None), F.lit(None), F.lit(False)).unionByName(
        versions(one_per_seq(edits), F.col("edited_at"), F.col("seq"), F.col("deleted")))
    return both.groupBy("table_name", "op_type").agg(F.array_sort(F.collect_list("version")).alias("versions"))


def route_by_history(changes: DataFrame, history: DataFrame) -> DataFrame:
    """As :func:`route_changes`, by the rule in force when each change was received (``received_at``).

    A change finds its version in the list of its own rule, so edits add no rows to the join.
    """
    matched = join_small(_object_changes(changes), history, ["table_name", "op_type"])
    at = F.col("received_at")
    in_force = F.get(F.reverse(F.filter("versions", lambda v: v["since"].isNull() | (v["since"] <= at))), F.lit(0))
    ruled = matched.withColumn("_rule", in_force).where("NOT _rule.removed")
    return _cut_to_rule(ruled.withColumns({name: F.col("_rule")[name]
                                           for name in ("sink_type", "sink_table", "sink_columns", "sink_pk")}))


def change_routing(spark: SparkSession, base: str) -> DataFrame:
    """Kept change records routed by their table and operation, with only the rule's columns."""
    routed = route_changes(parsed_changes(spark, base), sink_rules(spark, base))
    return routed.drop("op_type")


def write_routed(routed: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write each routed record to the sink its rule names: one folder per (sink_type, sink_table).

    With ``mode="overwrite"`` only the sinks present in ``routed`` are replaced
    (dynamic partition overwrite), so rewriting a batch does not duplicate records.
    """
    (routed.repartition("sink_type", "sink_table").write.mode(mode)
           .option("partitionOverwriteMode", "dynamic").partitionBy("sink_type", "sink_table").parquet(path))


def current_dimension_rows(routed: DataFrame, sink_type: str = "hbase") -> DataFrame:
    """The stored row per (sink table, pk) after applying changes in ``seq`` order.

    A delete removes the row; any other change replaces it with its routed
    data. The last change per key decides, found with a partial aggregate.
    Deleted keys are kept as tombstones (``deleted``) so that replaying an
    older batch cannot bring a row back.
    """
    rows = routed.where((F.col("sink_type") == sink_type) & F.col("pk").isNotNull())
    last = rows.groupBy("sink_table", "pk").agg(
        F.max_by(F.struct((F.col("op_type") == "delete").alias("deleted"), "data", "seq"), "seq").alias("_l"))
    return last.select("sink_table", "pk", "_l.data", F.col("_l.seq").alias("last_seq"), "_l.deleted")


def dimension_upsert(spark: SparkSession, base: str) -> DataFrame:
    """Current dimension rows after all hbase-bound changes: ``sink_table, pk, data, last_seq``."""
    routed = route_changes(parsed_changes(spark, base), sink_rules(spark, base))
    current = current_dimension_rows(routed)
    return current.where(~F.col("deleted")).drop("deleted")


def merge_dimension_state(state: DataFrame | None, changes: DataFrame) -> DataFrame:
    """Merge new current rows (with tombstones) into a stored state; the larger ``last_seq`` wins."""
    if state is None:
        return changes
    both = state.unionByName(changes)
    last = both.groupBy("sink_table", "pk").agg(F.max_by(F.struct("data", "last_seq", "deleted"), "last_seq")
                                                 .alias("_l"))
    return last.select("sink_table", "pk", "_l.data", "_l.last_seq", "_l.deleted")


def write_dimension_tables(state: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write one keyed table per sink table (a folder per ``sink_table``), tombstones included."""
    state.repartition("sink_table").write.mode(mode).partitionBy("sink_table").parquet(path)


CHANGE_LOG_FILTER_SQL = """
WITH c AS (SELECT DISTINCT seq, value FROM change_log_raw WHERE json_valid(value) AND json_type(value) = 'OBJECT')
SELECT seq, json_extract_string(value, '$.table') AS table_name, json_extract_string(value, '$.type') AS op_type,
       json_extract(value, '$.data')::VARCHAR AS data, value
FROM c
WHERE json_type(value, '$.data') IS NOT NULL AND json_type(value, '$.data') <> 'NULL'
  AND coalesce(json_extract_string(value, '$.data'), '') <> ''
"""

CHANGE_COUNTS_BY_TABLE_SQL = """
WITH c AS (SELECT DISTINCT seq, value FROM change_log_raw WHERE json_valid(value) AND json_type(value) = 'OBJECT')
SELECT json_extract_string(value, '$.table') AS table_name, json_extract_string(value, '$.type') AS op_type,
       count(*) AS changes,
       count(*) FILTER (WHERE json_type(value, '$.data') IS NOT NULL AND json_type(value, '$.data') <> 'NULL'
                        AND coalesce(json_extract_string(value, '$.data'), '') <> '') AS with_data
FROM c GROUP BY ALL
"""


def read_sink_rules(spark: SparkSession, url: str, table: str = "sink_rules", camel: bool = True,
                    properties: dict[str, str] | None = None) -> DataFrame:
    """The routing rules read through a database connection, with camelCase column names.

    Routing takes the names as stored (``camel=False``).
    """
    from keelson.sources.jdbc import read_jdbc
    return read_jdbc(spark, url, table, camel=camel, properties=properties)


def read_rule_history(spark: SparkSession, url: str, properties: dict[str, str] | None = None) -> DataFrame:
    """The rules at the start and their edits, read through a database connection."""
    return rule_history(*(read_sink_rules(spark, url, table, False, properties) for table in ("sink_rules", "rule_edits")))
