"""Comparing a Spark result with rows computed another way (DuckDB or plain Python)."""

from __future__ import annotations

import datetime as dt
import glob
import json
import math
import os
from collections import Counter

import duckdb


def duckdb_rows(base: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` in DuckDB with every Parquet table of ``base`` registered as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(base, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def normalise(value, places: int = 6):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return round(value, places)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, (list, tuple)):
        return tuple(normalise(v, places) for v in value)
    if hasattr(value, "as_integer_ratio") and not isinstance(value, int):
        return round(float(value), places)
    return value


def canonical_json(text):
    """JSON text in a canonical form (sorted keys, no spaces), so texts compare as parsed values."""
    if text is None:
        return None
    return json.dumps(json.loads(text), sort_keys=True, separators=(",", ":"))


def as_bag(rows, places: int = 6, json_positions=()) -> Counter:
    bag = Counter()
    for row in rows:
        values = [canonical_json(v) if i in json_positions else v for i, v in enumerate(row)]
        bag[tuple(normalise(v, places) for v in values)] += 1
    return bag


def assert_same_rows(df, expected_names, expected_rows, places: int = 6, json_columns=()):
    got = df.collect()
    assert list(df.columns) == list(expected_names), (df.columns, expected_names)
    positions = {list(expected_names).index(c) for c in json_columns}
    have, want = as_bag(got, places, positions), as_bag(expected_rows, places, positions)
    if have != want:
        missing = list((want - have).items())[:5]
        extra = list((have - want).items())[:5]
        raise AssertionError(f"rows differ: {sum((want - have).values())} missing, "
                             f"{sum((have - want).values())} extra\nmissing: {missing}\nextra: {extra}")


def assert_matches_sql(df, base: str, sql: str, places: int = 6, json_columns=()):
    names, rows = duckdb_rows(base, sql)
    assert_same_rows(df, names, rows, places, json_columns)
