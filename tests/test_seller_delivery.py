"""Seller delivery performance on a few rows worked out by hand.

All rows are made up for the test: one seller with two lines in the same
order, a late delivery, an undelivered order, a line of an unknown order and
a seller missing from the seller table.
"""

from __future__ import annotations

import pytest

from bazaar.operators import staging
from bazaar.operators.operations import seller_delivery_performance
from bazaar.sources.registry import RAW_COLUMNS


def _raw(spark, table, rows):
    columns = RAW_COLUMNS[table]
    return spark.createDataFrame([tuple(r.get(c) for c in columns) for r in rows], ", ".join(f"{c} string" for c in columns))


def _order(order_id, purchased, delivered, estimated):
    return {"order_id": order_id, "customer_id": "c", "order_status": "delivered", "order_purchase_timestamp": purchased,
            "order_delivered_customer_date": delivered, "order_estimated_delivery_date": estimated}


def _line(order_id, item, seller):
    return {"order_id": order_id, "order_item_id": item, "seller_id": seller, "shipping_limit_date": "2023-01-02 00:00:00"}


@pytest.fixture(scope="module")
def result(spark):
    orders = [
        _order("o1", "2023-01-01 00:00:00", "2023-01-03 00:00:00", "2023-01-10 00:00:00"),  # 2 days, on time
        _order("o2", "2023-01-01 00:00:00", "2023-01-15 12:00:00", "2023-01-10 00:00:00"),  # 14.5 days, late
        _order("o3", "2023-01-01 00:00:00", None, "2023-01-10 00:00:00"),  # not delivered
    ]
    lines = [_line("o1", "1", "s1"), _line("o1", "2", "s1"), _line("o2", "1", "s1"), _line("o3", "1", "s1"),
             _line("o_missing", "1", "s1"), _line("o2", "2", "s_unlisted")]
    sellers = [{"seller_id": "s1", "seller_zip_code_prefix": "01001", "seller_city": "x", "seller_state": "SP"}]
    df = seller_delivery_performance(
        staging.stage_orders(_raw(spark, "order_headers", orders)),
        staging.stage_order_items(_raw(spark, "order_lines", lines)),
        _raw(spark, "merchants", sellers),
    )
    return {r["seller_id"]: r.asDict() for r in df.collect()}


def test_each_order_counts_once_per_seller(result):
    assert result["s1"] == {"seller_id": "s1", "seller_state": "SP", "orders": 4, "delivered_orders": 2,
                            "late_deliveries": 1, "mean_delivery_days": 8.25}


def test_unlisted_seller_keeps_its_orders(result):
    assert result["s_unlisted"] == {"seller_id": "s_unlisted", "seller_state": None, "orders": 1,
                                    "delivered_orders": 1, "late_deliveries": 1, "mean_delivery_days": 14.5}
