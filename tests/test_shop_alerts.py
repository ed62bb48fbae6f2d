"""Stream alerts on clicks and orders give the same rows as SQL in any batching and after a restart."""

from __future__ import annotations

import datetime as dt
import json
import os

import pyarrow as pa
import pytest

from keelson.streaming import shop_alerts
from tests.compare import assert_matches_sql
from tests.test_stream_feeds import parts_of, run_in_two_parts, table

JOBS = [("ad_click_log", shop_alerts.run_click_floods, shop_alerts.CLICK_FLOODS_SQL),
        ("change_log_raw", shop_alerts.run_unpaid_orders, shop_alerts.UNPAID_ORDERS_SQL)]


@pytest.mark.parametrize("name, job, sql", JOBS, ids=["clicks", "orders"])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_alerts_in_any_batching(spark, data_root, scratch, folder, name, job, sql):
    base = os.path.join(data_root, folder)
    found = run_in_two_parts(spark, parts_of(table(base, name), 5), scratch, lambda stream, path, ended: job(stream, path))
    assert_matches_sql(found, base, sql)


def test_every_click_is_valid_or_excess(spark, scratch):
    clicks = pa.table({"seq": range(60), "user_id": [1] * 50 + [2] * 10, "ad_id": [7] * 60, "ts": [86_400 * (i % 2) for i in range(60)]})
    found = run_in_two_parts(spark, parts_of(clicks, 4), scratch, lambda stream, path, ended: shop_alerts.run_click_floods(stream, path))
    days = [dt.date(1970, 1, 1), dt.date(1970, 1, 2)]
    assert sorted(map(tuple, found.collect())) == [(1, 7, days[0], 40, 5), (1, 7, days[1], 41, 5)]
    job = os.path.join(scratch, "job")
    valid, excess, warnings = (spark.read.parquet(os.path.join(job, name)) for name in ("valid", "excess", "warnings"))
    assert (valid.count(), excess.count()) == (50, 10) and sorted(row.seq for row in warnings.collect()) == [40, 41]


def test_orders_around_their_due_time(spark, scratch):
    """Paid or deleted just before or at the due time, paid before the order, opened twice; one record a batch."""
    start, rows = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc), []

    def add(seconds, source, kind, **data):
        value = json.dumps({"table": source, "type": kind, "data": data})
        rows.append((len(rows), start + dt.timedelta(seconds=seconds), value))

    add(0, "payment_info", "insert", id=1, order_id=5)
    add(0, "order_info", "delete", id=4)
    for order in range(1, 7):
        add(1, "order_info", "Insert", id=order, user_id=9, total_amount="1.50")
    add(600, "order_info", "insert", id=6, user_id=8, total_amount="2.50")
    add(900, "payment_info", "insert", id=2, order_id=1)
    add(900, "order_info", "DELETE", id=3)
    add(901, "payment_info", "insert", id=3, order_id=2)
    add(2000, "user_info", "insert", id=1)
    seqs, times, values = zip(*rows)
    changes = pa.table({"seq": seqs, "received_at": pa.array(times, pa.timestamp("us", "UTC")), "value": values})
    found = run_in_two_parts(spark, parts_of(changes, len(rows)), scratch, lambda stream, path, ended: shop_alerts.run_unpaid_orders(stream, path))
    assert sorted((row.order_id, row.user_id, row.paid_at is not None) for row in found.collect()) == [(2, 9, True), (4, 9, False), (6, 9, False)]
