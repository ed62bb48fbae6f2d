"""Parsing raw delimited feed lines (``feed_lines``) into typed rows, with a quarantine.

Layouts by ``source``:

* ``behavior``  ``user_id,item_id,category_id,behavior,ts``
* ``ad_click``  ``user_id,ad_id,province,city,ts``
* ``sensor``    ``id,ts,vc``, split on commas when the line has one, else on single spaces

Trailing empty fields are dropped before counting and extra fields are
ignored. Numbers are strict (see :mod:`keelson.functions.numbers`); text
fields are kept as given. A line with too few fields or a bad number is
rejected; rejected lines are kept unchanged for the quarantine output.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.functions.numbers import strict_integer
from keelson.sources.tables import one_per_seq, read_table

# Field layouts per source: (name, type) in line order; type None is text.
LAYOUTS = {
    "behavior": [("user_id", "bigint"), ("item_id", "bigint"), ("category_id", "int"),
                 ("behavior", None), ("ts", "bigint")],
    "ad_click": [("user_id", "bigint"), ("ad_id", "bigint"), ("province", None), ("city", None),
                 ("ts", "bigint")],
    "sensor": [("id", None), ("ts", "bigint"), ("vc", "int")],
}

OUTPUT_COLUMNS = [("user_id", "bigint"), ("item_id", "bigint"), ("category_id", "int"), ("behavior", "string"),
                  ("ad_id", "bigint"), ("province", "string"), ("city", "string"), ("id", "string"),
                  ("ts", "bigint"), ("vc", "int")]


def _fields(line: Column, sep: str) -> Column:
    """Split on ``sep`` (a comma or a space) after removing trailing separators.

    Removing them first makes trailing empty fields vanish, as field
    counting expects.
    """
    return F.split(F.regexp_replace(line, rf"{sep}+\z", ""), sep, -1)


def load_records(lines: DataFrame, layout: list[tuple[str, str | None]], sep: str = ",",
                 line: str = "line", keep: tuple[str, ...] = ("seq",)) -> DataFrame:
    """Parse one delimited layout: typed columns in ``layout`` order plus ``ok``.

    ``layout`` lists ``(name, type)`` pairs, type ``None`` for text; numbers are
    strict. Fields are null when the line is rejected.
    """
    fields = _fields(F.col(line), sep)
    parsed, checks = [], [F.size(fields) >= len(layout)]
    for i, (name, kind) in enumerate(layout):
        raw = F.try_element_at(fields, F.lit(i + 1))
        value = raw if kind is None else strict_integer(raw, kind)
        if kind is not None:
            checks.append(value.isNotNull())
        parsed.append((name, value))
    ok = checks[0]
    for check in checks[1:]:
        ok = ok & check
    ok = F.coalesce(ok, F.lit(False))
    return lines.select(*keep, ok.alias("ok"), *[F.when(ok, v).alias(n) for n, v in parsed])


def parse_lines(lines: DataFrame) -> DataFrame:
    """One row per line: ``seq, source, ok`` and the parsed fields (null when rejected or not in the layout)."""
    sensor_sep = F.when(F.col("line").contains(","), F.lit(",")).otherwise(F.lit(" "))
    fields = (F.when(F.col("source") == "sensor",
                     F.when(sensor_sep == ",", _fields(F.col("line"), ",")).otherwise(_fields(F.col("line"), " ")))
               .otherwise(_fields(F.col("line"), ",")))
    rows = lines.withColumn("_f", fields)
    values: dict[str, list[tuple[Column, Column]]] = {name: [] for name, _ in OUTPUT_COLUMNS}
    ok_by_source = []
    for source, layout in LAYOUTS.items():
        is_source = F.col("source") == source
        checks = [F.size("_f") >= len(layout)]
        parsed = {}
        for i, (name, kind) in enumerate(layout):
            raw = F.try_element_at("_f", F.lit(i + 1))
            value = raw if kind is None else strict_integer(raw, kind)
            parsed[name] = value
            if kind is not None:
                checks.append(value.isNotNull())
        ok = checks[0]
        for check in checks[1:]:
            ok = ok & check
        ok_by_source.append((is_source, ok))
        for name, value in parsed.items():
            values[name].append((is_source, value))
    ok_expr = F.lit(False)
    for is_source, ok in reversed(ok_by_source):
        ok_expr = F.when(is_source, F.coalesce(ok, F.lit(False))).otherwise(ok_expr)
    rows = rows.withColumn("ok", ok_expr)
    out = [F.col("seq"), F.col("source"), F.col("ok")]
    for name, kind in OUTPUT_COLUMNS:
        expr = F.lit(None).cast(kind)
        for is_source, value in values[name]:
            expr = F.when(is_source & F.col("ok"), value.cast(kind)).otherwise(expr)
        out.append(expr.alias(name))
    return rows.select(*out)


def feed_line_ingest(spark: SparkSession, base: str) -> DataFrame:
    """Every feed line parsed into its layout's typed columns, with ``ok`` marking accepted lines."""
    return parse_lines(one_per_seq(read_table(spark, base, "feed_lines")))


def write_ingested(lines: DataFrame, target: str, mode: str = "errorifexists") -> dict[str, str]:
    """Write accepted rows to one typed table per layout and rejected lines, unchanged, to a quarantine.

    Lines are parsed once and persisted, then filtered per output.
    """
    parsed = parse_lines(one_per_seq(lines)).join(lines.select("seq", "line").dropDuplicates(["seq"]), ["seq"])
    parsed = parsed.persist()
    paths = {}
    try:
        for source, layout in LAYOUTS.items():
            path = os.path.join(target, source)
            (parsed.where((F.col("source") == source) & F.col("ok"))
                   .select("seq", *[name for name, _ in layout]).write.mode(mode).parquet(path))
            paths[source] = path
        path = os.path.join(target, "quarantine")
        parsed.where(~F.col("ok")).select("seq", "source", "line").write.mode(mode).parquet(path)
        paths["quarantine"] = path
    finally:
        parsed.unpersist()
    return paths
