"""Visits, attribution, items bought together and shop tables against row-by-row models and SQL."""

from __future__ import annotations

import collections
import datetime as dt
import itertools
import json
import os
import random
from decimal import Decimal

import pytest

from keelson.plans import ads, recommendations, shop, visits
from tests.compare import assert_matches_sql


def test_row_versions_equal_sql_on_odd_tables(spark, odd):
    assert_matches_sql(shop.row_version_history(spark, odd), odd, shop.ROW_VERSION_HISTORY_SQL, json_columns=["data"])


def test_visits_of_a_busy_device(spark):
    """One device has nearly all records, with equal times and copies; its visits run across pieces."""
    r, pause = random.Random(1), 50
    rows = [(seq, "busy" if r.random() < 0.95 else r.choice("ab"), r.randint(0, 30_000), r.choice([None, "p", "q"])) for seq in range(3000)]
    expected = []
    for mid, own in itertools.groupby(sorted(rows, key=lambda x: (x[1], x[2], x[0])), key=lambda x: x[1]):
        last = None
        for seq, _, ts, page in own:
            if last is None or ts - last > pause:
                expected.append([mid, ts, ts, 0, 0, None, None])
            visit, last = expected[-1], ts
            visit[2], visit[3], visit[4] = ts, visit[3] + 1, visit[4] + (page is not None)
            visit[5], visit[6] = visit[5] or page, page or visit[6]
    found = visits.visits(spark.createDataFrame(rows + rows[:200], "seq long, mid string, ts long, page string"), pause)
    assert sorted(map(list, found.collect()), key=str) == sorted(expected, key=str)


def test_purchases_of_one_heavy_user(spark, scratch):
    r = random.Random(2)
    clicks = [(seq, r.choice([1, 1, 1, 2]), r.randint(1, 3), r.choice([None, "x"]), "c", r.randint(0, 400)) for seq in range(900)]
    buys = [(seq, r.choice([1, 1, 3]), 5, 1, r.choice(["buy", "buy", "Buy", "pv"]), r.choice([None, r.randint(0, 400)])) for seq in range(900)]
    spark.createDataFrame(clicks + clicks[:50], "seq long, user_id long, ad_id long, province string, city string, ts long") \
        .write.parquet(os.path.join(scratch, "ad_click_log.parquet"))
    spark.createDataFrame(buys + buys[:50], "seq long, user_id long, item_id long, category_id int, behavior string, ts long") \
        .write.parquet(os.path.join(scratch, "behavior_log.parquet"))
    expected = {(c[3], c[2]): [0, 0, set()] for c in clicks}
    for click in clicks:
        expected[click[3], click[2]][0] += 1
    for _, user, _, _, behavior, ts in buys:
        before = [c for c in clicks if c[1] == user and ts is not None and c[5] <= ts]
        if behavior == "buy" and before:
            click = max(before, key=lambda c: (c[5], c[0]))
            expected[click[3], click[2]][1] += 1
            expected[click[3], click[2]][2].add(user)
    found = {(row.province, row.ad_id): (row.clicks, row.purchases, row.buyers) for row in ads.ad_purchase_attribution(spark, scratch).collect()}
    assert found == {key: (n, bought, len(users)) for key, (n, bought, users) in expected.items()}


def test_pairs_of_large_baskets(spark):
    """Baskets above the limit are paired up block by block; every pair counts once."""
    r = random.Random(3)
    bought = {(user, item) for user in range(12) for item in r.sample(range(60), r.choice([1, 5, 40]))}
    expected = collections.Counter((a, b) for (u, a), (v, b) in itertools.product(bought, bought) if u == v and a < b)
    found = recommendations.pair_counts(spark.createDataFrame(sorted(bought), "user_id long, item_id long"), basket=7)
    assert {(row.a, row.b): row.buyers for row in found.collect()} == expected


def changes(spark, scratch, *records):
    """Write change records, given as (table, type, data) in order."""
    rows = [(seq, dt.datetime(2024, 1, 1), json.dumps({"table": table, "type": kind, "data": data}))
            for seq, (table, kind, data) in enumerate(records)]
    spark.createDataFrame(rows + rows[:2], "seq long, received_at timestamp, value string").write.parquet(
        os.path.join(scratch, "change_log_raw.parquet"))


def test_deleted_and_missing_rows(spark, scratch):
    line = {"order_id": 1, "sku_id": 7, "sku_num": 2, "order_price": "1.10"}
    changes(spark, scratch,
            ("order_detail", "insert", {"id": 1, **line}), ("order_detail", "insert", {"id": 2, **line, "order_id": 9}),
            ("order_detail", "DELETE", {"id": 1}), ("order_detail", "update", {"id": 1, **line, "sku_num": 3}),
            ("order_detail", "insert", {"id": 3, **line}), ("order_detail", "delete", {"id": 3}), ("order_detail", "insert", {"id": None}),
            ("order_info", "insert", {"id": 1, "user_id": 5, "province_id": 4, "order_status": "new", "total_amount": "10.00"}),
            ("sku_info", "insert", {"id": 7, "sku_name": "s", "spu_id": 8, "tm_id": 6}), ("sku_info", "delete", {"id": 7}),
            ("payment_info", "insert", {"id": 1, "order_id": 1, "total_amount": "3.35"}),
            ("payment_info", "insert", {"id": 2, "order_id": 1, "total_amount": None}),
            ("payment_info", "insert", {"id": 3, "order_id": None, "total_amount": "1.00"}),
            ("payment_info", "insert", {"id": 4, "total_amount": "2.00"}), ("payment_info", "insert", {"id": 5, "order_id": 8, "total_amount": "4"}))
    wide = {row.line_id: (row.sku_num, row.user_id, row.order_status, row.sku_name, row.tm_name)
            for row in shop.order_line_wide(spark, scratch).collect()}
    assert wide == {1: (3, 5, "new", None, None), 2: (2, None, None, None, None)}
    paid = {row.order_id: (row.order_amount, row.payments, row.paid_amount, row.difference)
            for row in shop.payment_reconciliation(spark, scratch).collect()}
    assert paid == {1: (Decimal("10.00"), 2, Decimal("3.35"), Decimal("-6.65")), None: (None, 2, Decimal("3.00"), None),
                    8: (None, 1, Decimal("4.00"), None)}


def test_versions_of_a_row_that_always_changes(spark):
    """One row has nearly all changes; deletes end a version, also twice in a row."""
    r, rows = random.Random(4), []
    for seq in range(1500):
        change = {"table": "t", "type": r.choice(["insert", "update", "Delete", None]), "data": {"id": 1 if r.random() < 0.9 else r.randint(2, 9)}}
        rows.append((seq, dt.datetime(2024, 1, 1) + dt.timedelta(seconds=seq // 3), json.dumps(change)))
    expected, current = {}, {}
    for seq, at, value in rows:
        change = json.loads(value)
        key = str(change["data"]["id"])
        if key in current:
            expected[current.pop(key)][2] = at
        if change["type"] != "Delete":
            expected[seq] = [key, at, None]
            current[key] = seq
    found = shop.row_versions(spark.createDataFrame(rows + rows[:99], "seq long, received_at timestamp, value string")).collect()
    assert {row.seq: [row.id, row.valid_from, row.valid_to] for row in found} == expected and len(found) == len(expected)


def test_sales_of_orders_without_a_date(spark, scratch):
    line = {"order_id": 1, "sku_id": 7, "sku_num": 2, "order_price": "1.10"}
    changes(spark, scratch, ("order_detail", "insert", {"id": 1, **line}), ("order_detail", "insert", {"id": 2, **line, "sku_num": None}),
            ("order_detail", "insert", {"id": 3, **line, "order_id": 2}), ("order_detail", "insert", {"id": 4, **line, "order_id": None}),
            ("order_info", "insert", {"id": 1, "user_id": 5, "province_id": 4, "create_time": "2024-02-29 23:59:59"}),
            ("order_info", "insert", {"id": 2, "user_id": 5, "province_id": None, "create_time": "2024-02-30 00:00:00"}))
    day = dt.date(2024, 2, 29)
    found = {tuple(row)[:4]: tuple(row)[4:] for row in shop.sales_report(spark, scratch).collect()}
    dated, rest = (2, 1, 1, Decimal("2.20")), (2, 1, 1, Decimal("4.40"))
    assert found == {(0, None, None, None): (4, 2, 1, Decimal("6.60")), (1, day, None, None): dated, (2, day, 4, None): dated,
                     (3, day, 4, None): dated, (1, None, None, None): rest, (2, None, None, None): rest, (3, None, None, None): rest}
