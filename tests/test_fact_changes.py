"""Merging into the stored order fact, and the history of orders, on made-up orders."""

from __future__ import annotations

import datetime as dt

import pytest

from bazaar.operators import staging
from bazaar.plans import snapshots
from bazaar.sources.registry import RAW_COLUMNS, string_schema


def raw(spark, table, rows):
    columns = RAW_COLUMNS[table]
    return spark.createDataFrame([tuple(r.get(c) for c in columns) for r in rows], string_schema(columns))


def orders_of(spark, statuses, **more):
    return raw(spark, "order_headers", [dict(order_id=i, order_status=s, order_purchase_timestamp="2024-01-02 03:04:05", **more) for i, s in statuses])


def payments_of(spark, amounts):
    rows = [dict(order_id=i, payment_sequential="1", payment_type="voucher", payment_value=v) for i, v in amounts]
    return staging.stage_payments(raw(spark, "order_payments", rows))


def test_history_keeps_every_version_of_an_order(spark, tmp_path):
    path, day = str(tmp_path / "history"), lambda d: dt.date(2024, 1, d)
    record = lambda statuses, d: snapshots.record_export(spark, path, orders_of(spark, statuses), day(d))
    assert record([("a", "new"), ("b", None), ("b", None)], 1) == 2
    assert record([("a", "sent"), ("b", None), ("c", "new")], 5) == 2
    assert record([("a", "sent"), ("c", "new")], 5) == 0
    assert record([("a", "sent"), ("c", "lost")], 5) == 1
    assert record([("a", "new"), ("c", None)], 9) == 2
    with pytest.raises(ValueError):
        record([("a", "old")], 8)
    found = sorted((r.order_id, r.valid_from.day, r.valid_to and r.valid_to.day, r.order_status) for r in snapshots.order_history(spark, path).collect())
    assert found == [("a", 1, 5, "new"), ("a", 5, 9, "sent"), ("a", 9, None, "new"), ("b", 1, None, None), ("c", 5, 9, "lost"), ("c", 9, None, None)]
