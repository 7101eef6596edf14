"""Payment mix per month and type on a few rows worked out by hand.

All rows are made up for the test: an order paying twice by card, an
exact repeated payment row, an unreadable instalment count, a payment of an
unknown order and an order with an unknown purchase time.
"""

from __future__ import annotations

import datetime as dt

import pytest

from bazaar.operators import staging
from bazaar.operators.operations import payment_mix_monthly
from bazaar.operators.order_fact import purchase_times
from bazaar.sources.registry import RAW_COLUMNS


def _raw(spark, table, rows):
    columns = RAW_COLUMNS[table]
    return spark.createDataFrame([tuple(r.get(c) for c in columns) for r in rows], ", ".join(f"{c} string" for c in columns))


def _payment(order, seq, kind, value, instalments):
    return {"order_id": order, "payment_sequential": seq, "payment_type": kind, "payment_value": value,
            "payment_installments": instalments}


@pytest.fixture(scope="module")
def result(spark):
    orders = [
        {"order_id": "o1", "customer_id": "c1", "order_purchase_timestamp": "2023-01-05 10:00:00"},
        {"order_id": "o2", "customer_id": "c2", "order_purchase_timestamp": "2023-01-20 10:00:00"},
        {"order_id": "o3", "customer_id": "c3", "order_purchase_timestamp": "not a time"},
    ]
    payments = [
        _payment("o1", "1", "credit_card", "10.00", "2"),
        _payment("o1", "2", "credit_card", "5.005", "4"),
        _payment("o1", "3", "voucher", "1.00", "1"),
        _payment("o2", "1", "credit_card", "20.00", "x"),
        _payment("o2", "1", "credit_card", "20.00", "x"),  # an exact repeat counts once
        _payment("o3", "1", "bank_slip", "7.50", "1"),
        _payment("o_missing", "1", "bank_slip", "3.00", None),
    ]
    purchases = purchase_times(staging.stage_orders(_raw(spark, "order_headers", orders)))
    rows = payment_mix_monthly(purchases, _raw(spark, "order_payments", payments)).collect()
    return {(r["order_month"], r["payment_type"]): r.asDict() for r in rows}


def test_card_payments_in_january(result):
    card = result[(dt.date(2023, 1, 1), "credit_card")]
    assert (card["payments"], card["orders"], card["total_value"]) == (3, 2, 35.01)
    assert card["mean_instalments"] == 3.0


def test_unknown_time_and_unknown_order(result):
    assert set(result) == {
        (dt.date(2023, 1, 1), "credit_card"), (dt.date(2023, 1, 1), "voucher"),
        (dt.date(1970, 1, 1), "bank_slip"), (None, "bank_slip"),
    }
    unknown = result[(None, "bank_slip")]
    assert (unknown["payments"], unknown["orders"], unknown["total_value"], unknown["mean_instalments"]) == (1, 1, 3.0, None)
    assert result[(dt.date(1970, 1, 1), "bank_slip")]["total_value"] == 7.5
