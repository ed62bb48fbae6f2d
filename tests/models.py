"""Plain-Python row-by-row models of the warehouse and ingest jobs, giving the expected rows in tests."""

from __future__ import annotations

import json
import re
from collections import defaultdict


def loads_object(text):
    try:
        value = json.loads(text)
    except (ValueError, TypeError):
        return None
    return value if isinstance(value, dict) else None


def as_text(value):
    """A JSON value as text: strings unquoted, everything else as JSON."""
    if value is None:
        return None
    if isinstance(value, str):
        return value
    return json.dumps(value, separators=(",", ":"))


def app_log_rows(records):
    """``records``: (seq, value) pairs, one per seq. Returns app_log_split rows."""
    seen = set()
    out = []
    for seq, value in sorted(records):
        obj = loads_object(value)
        if obj is None:
            continue
        common = obj.get("common") if isinstance(obj.get("common"), dict) else None
        mid = as_text(common.get("mid")) if common else None
        flag = common.get("is_new") if common else None
        repaired = False
        if isinstance(flag, str) and flag == "1" and mid is not None:
            repaired = mid in seen
            seen.add(mid)
        is_new = "0" if repaired else as_text(flag)
        record = obj
        if repaired:
            record = dict(obj)
            record["common"] = dict(common, is_new="0")
        page = obj.get("page") if isinstance(obj.get("page"), dict) else None
        page_id_value = page.get("page_id") if page else None
        page_id = as_text(page_id_value)
        start = as_text(obj.get("start"))
        displays = obj.get("displays")
        if start:
            out.append(("start", seq, None, mid, is_new, page_id, json.dumps(record)))
        elif isinstance(displays, list) and displays:
            for pos, element in enumerate(displays):
                shown = {k: v for k, v in element.items() if k != "page_id"}
                if page_id_value is not None:
                    shown["page_id"] = page_id_value
                out.append(("display", seq, pos, mid, is_new, page_id, json.dumps(shown)))
        else:
            out.append(("page", seq, None, mid, is_new, page_id, json.dumps(record)))
    return out


def kept_changes(records):
    """Parsed change records whose data is non-empty text, in seq order."""
    kept = []
    for seq, value in sorted(records):
        obj = loads_object(value)
        if obj is None or "data" not in obj:
            continue
        data = obj["data"]
        if data is None or data == "":
            continue
        kept.append((seq, obj))
    return kept


def routed_changes(records, rules):
    """change_routing rows plus the operation: (seq, op, sink_type, sink_table, sink_pk, pk, data)."""
    by_key = {(r["source_table"], r["operate_type"]): r for r in rules}
    out = []
    for seq, obj in kept_changes(records):
        data = obj["data"]
        if not isinstance(data, dict):
            continue
        rule = by_key.get((obj.get("table"), obj.get("type")))
        if rule is None:
            continue
        columns = [c.strip() for c in rule["sink_columns"].split(",")]
        picked = {k: data[k] for k in columns if k in data}
        pk = as_text(data.get(rule["sink_pk"])) if rule["sink_pk"] is not None else None
        out.append((seq, obj.get("type"), rule["sink_type"], rule["sink_table"], rule["sink_pk"], pk,
                    json.dumps(picked)))
    return out


def dimension_rows(routed):
    last = {}
    for seq, op, sink_type, table, _, pk, data in sorted(routed):
        if sink_type == "hbase" and pk is not None:
            last[(table, pk)] = (op, data, seq)
    return [(t, pk, data, seq) for (t, pk), (op, data, seq) in last.items() if op != "delete"]


NUMBER = re.compile(r"^[+-]?[0-9]+$")
LIMITS = {"bigint": (-(2 ** 63), 2 ** 63 - 1), "int": (-(2 ** 31), 2 ** 31 - 1)}
LAYOUTS = {
    "behavior": [("user_id", "bigint"), ("item_id", "bigint"), ("category_id", "int"), ("behavior", None),
                 ("ts", "bigint")],
    "ad_click": [("user_id", "bigint"), ("ad_id", "bigint"), ("province", None), ("city", None), ("ts", "bigint")],
    "sensor": [("id", None), ("ts", "bigint"), ("vc", "int")],
}
COLUMNS = ["user_id", "item_id", "category_id", "behavior", "ad_id", "province", "city", "id", "ts", "vc"]


def parse_feed_line(source, line):
    layout = LAYOUTS.get(source)
    empty = {c: None for c in COLUMNS}
    if layout is None:
        return False, empty
    sep = "," if source != "sensor" or "," in line else " "
    fields = line.split(sep)
    while fields and fields[-1] == "":
        fields.pop()
    if len(fields) < len(layout):
        return False, empty
    parsed = {}
    for (name, kind), text in zip(layout, fields):
        if kind is None:
            parsed[name] = text
            continue
        if not NUMBER.match(text):
            return False, empty
        number = int(text)
        lo, hi = LIMITS[kind]
        if not lo <= number <= hi:
            return False, empty
        parsed[name] = number
    return True, {c: parsed.get(c) for c in COLUMNS}


def feed_rows(records):
    out = []
    for seq, source, line in records:
        ok, values = parse_feed_line(source, line)
        out.append((seq, source, ok, *[values[c] for c in COLUMNS]))
    return out


def group_count(rows, key):
    counts = defaultdict(int)
    for row in rows:
        counts[key(row)] += 1
    return counts
