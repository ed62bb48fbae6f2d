"""Numbers and JSON payloads are taken only when the whole text is one."""

from __future__ import annotations

import pytest

from keelson.functions.numbers import strict_integer
from keelson.plans.warehouse import parse_payloads


def test_numbers_with_anything_around_them_are_rejected(spark):
    texts = ["4", "+4", "-4", "4\r", "4\n", " 4", "4 ", "4.0", "", "x", None]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(strict_integer("t").alias("n")).collect()
    assert [r.n for r in rows] == [4, 4, -4] + [None] * 8


@pytest.mark.parametrize("repeated_keys", ["true", "false"])
def test_payloads_hold_exactly_one_object(spark, repeated_keys):
    """Whatever the session says of repeated keys. The malformed payloads are made up for the test."""
    texts = ['{"a":1}', ' {"a":1} ', '{"a":1,"a":2}', '{"a":1} trailing', '{"a":1}{"b":2}', '{"a":1},{"b":2}', '{"a":1},0]',
             '{"a":1},2] trailing', '{"a":1},', "[]", "null", "", None]
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", repeated_keys)
    rows = parse_payloads(spark.createDataFrame([(t,) for t in texts], "value string")).select("is_object").collect()
    assert [bool(r.is_object) for r in rows] == [True, True, True] + [False] * 10
