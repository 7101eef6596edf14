"""A small hand-checked shop: every reporting table and dashboard figure.

The rows below are made up for the test.  Expected values were worked out
by hand from the rules of each table.
"""

from __future__ import annotations

import datetime as dt

import pytest

from bazaar.operators import insights, order_fact, reporting, staging
from bazaar.sources.registry import RAW_COLUMNS, string_schema

EPOCH = dt.datetime(1970, 1, 1)


def _raw(spark, table, rows):
    """A raw table from dicts; unnamed columns are NULL."""
    columns = RAW_COLUMNS[table]
    return spark.createDataFrame([tuple(r.get(c) for c in columns) for r in rows], string_schema(columns))


@pytest.fixture(scope="module")
def shop(spark):
    customers = _raw(
        spark,
        "buyer_records",
        [
            dict(customer_id="c1", customer_unique_id="u1", customer_state="SP"),
            dict(customer_id="c2", customer_unique_id="u1", customer_state="SP"),
            dict(customer_id="c3", customer_unique_id="u1", customer_state="RJ"),
            dict(customer_id="c4", customer_unique_id=None, customer_state="MG"),
            dict(customer_id="c5", customer_unique_id="u5", customer_state="BA"),
        ],
    )
    orders = _raw(
        spark,
        "order_headers",
        [
            dict(order_id="o1", customer_id="c1", order_status="delivered", order_purchase_timestamp="2018-01-31 10:00:00"),
            dict(order_id="o2", customer_id="c1", order_status="delivered", order_purchase_timestamp="2018-02-01 09:00:00"),
            dict(order_id="o3", customer_id="c2", order_status="canceled", order_purchase_timestamp="2018-01-31 23:59:59"),
            dict(order_id="o4", customer_id="c3", order_status="delivered", order_purchase_timestamp="2018-03-15 12:00:00"),
            dict(order_id="o5", customer_id="c4", order_status="created", order_purchase_timestamp="n/a"),
            dict(order_id="o6", customer_id=None, order_status="delivered", order_purchase_timestamp="2018-03-20 08:00:00"),
        ],
    )
    items = _raw(
        spark,
        "order_lines",
        [
            dict(order_id=o, order_item_id=n, product_id=p, price=v)
            for o, n, p, v in [
                ("o1", "1", "p1", "10.00"),
                ("o1", "2", "p1", "10.00"),
                ("o1", "3", "p1", "10.00"),
                ("o2", "1", "p1", "12.50"),
                ("o3", "1", "p2", "40.00"),
                ("o4", "1", "p3", "5.25"),
                ("o4", "2", "p9", "7.00"),
                ("o5", "1", "p1", "8.00"),
                ("o6", "1", "p2", "n/a"),
            ]
        ],
    )
    payments = _raw(
        spark,
        "order_payments",
        [
            dict(order_id=o, payment_sequential=n, payment_type="credit_card", payment_value=v)
            for o, n, v in [("o1", "1", "15.00"), ("o1", "2", "7.50"), ("o2", "1", "14.25"), ("o3", "1", "44.00"), ("o5", "1", "9.00"), ("o6", "1", "3.50")]
        ],
    )
    reviews = _raw(
        spark,
        "order_reviews",
        [dict(review_id=r, order_id=o, review_score=s) for r, o, s in [("r1", "o1", "5"), ("r2", "o1", "4"), ("r3", "o2", "3"), ("r4", "o3", "x"), ("r5", "o4", "2")]],
    )
    products = _raw(
        spark,
        "catalog_products",
        [dict(product_id=p, product_category_name=c) for p, c in [("p1", "livros"), ("p2", "brinquedos"), ("p3", "outros")]],
    )
    translations = _raw(
        spark,
        "category_names",
        [dict(product_category_name="livros", product_category_name_english="books"), dict(product_category_name="brinquedos", product_category_name_english="toys")],
    )
    staged = dict(
        orders=staging.stage_orders(orders),
        items=staging.stage_order_items(items),
        payments=staging.stage_payments(payments),
        reviews=staging.stage_reviews(reviews),
        customers=staging.stage_customers(customers),
        products=staging.stage_products(products),
        translations=staging.stage_translations(translations),
        raw_orders=orders,
        raw_payments=payments,
    )
    staged["fact"] = order_fact.order_fact(staged["orders"], staged["payments"])
    staged["performance"] = reporting.product_performance(
        staged["orders"], staged["items"], staged["reviews"], staged["products"], staged["translations"]
    )
    return staged


def _set(df):
    return sorted(tuple(r) for r in df.collect())


def test_order_fact(shop):
    fact = shop["fact"]
    assert dict(fact.select("order_id", "total_amount").collect()) == {
        "o1": 22.5, "o2": 14.25, "o3": 44.0, "o4": 0.0, "o5": 9.0, "o6": 3.5,
    }
    o5 = fact.where("order_id = 'o5'").first()
    assert (o5.order_purchase_timestamp, o5.order_approved_at, o5.order_delivered_customer_date) == (EPOCH, EPOCH, EPOCH)


def test_customer_revenue(shop):
    got = _set(reporting.customer_revenue(shop["fact"], shop["customers"]))
    assert got == sorted(
        [
            ("u1", "SP", dt.datetime(2018, 1, 31, 10), dt.datetime(2018, 2, 1, 9), 3, 80.75),
            ("", "MG", EPOCH, EPOCH, 1, 9.0),
            ("u1", "RJ", dt.datetime(2018, 3, 15, 12), dt.datetime(2018, 3, 15, 12), 1, 0.0),
        ]
    )


def test_monthly_category_revenue(shop):
    purchases = order_fact.purchase_times(shop["orders"])
    got = _set(reporting.monthly_category_revenue(purchases, shop["items"], shop["products"], shop["translations"]))
    expected = [
        (dt.date(1970, 1, 1), "books", 8.0),
        (dt.date(2018, 1, 1), "toys", 40.0),
        (dt.date(2018, 1, 1), "books", 30.0),
        (dt.date(2018, 2, 1), "books", 12.5),
        (dt.date(2018, 3, 1), "toys", None),
    ]
    assert sorted(got, key=str) == sorted(expected, key=str)


def test_product_performance_weights_scores_by_units(shop):
    got = sorted(shop["performance"].collect(), key=lambda r: (str(r.product_id), str(r.order_date)))
    expected = sorted(
        [
            ("p1", dt.date(2018, 1, 31), "books", 3, 30.0, 4.125),
            ("p2", dt.date(2018, 1, 31), "toys", 1, 40.0, 0.0),
            ("p1", dt.date(2018, 2, 1), "books", 1, 12.5, 4.125),
            ("p3", dt.date(2018, 3, 15), None, 1, 5.25, 2.0),
            ("p9", dt.date(2018, 3, 15), None, 1, 7.0, 2.0),
            ("p2", dt.date(2018, 3, 20), "toys", 1, 0.0, 0.0),
            ("p1", None, "books", 1, 8.0, 4.125),
        ],
        key=lambda r: (str(r[0]), str(r[1])),
    )
    assert [tuple(r) for r in got] == expected


def test_cohort_retention(shop):
    got = _set(reporting.cohort_retention(shop["fact"]))
    assert got == sorted(
        [
            (dt.date(1970, 1, 1), 0, 1, 1, 100.0),
            (dt.date(2018, 1, 1), 0, 2, 2, 100.0),
            (dt.date(2018, 1, 1), 1, 2, 1, 50.0),
            (dt.date(2018, 3, 1), 0, 1, 1, 100.0),
        ]
    )


def test_dashboard_figures(shop):
    perf = shop["performance"]
    assert [tuple(r) for r in insights.top_categories(perf).collect()] == [("books", 5), ("toys", 2)]
    wide = _set(insights.top_category_trend_wide(perf))
    assert wide == [
        (dt.date(2018, 1, 1), 3, 1, None, None, None),
        (dt.date(2018, 2, 1), 1, None, None, None, None),
        (dt.date(2018, 3, 1), None, 1, None, None, None),
    ]
    totals = insights.product_totals(perf)
    assert _set(totals) == [("p1", 5, 4.125, 50.5), ("p2", 2, 0.0, 40.0), ("p3", 1, 2.0, 5.25), ("p9", 1, 2.0, 7.0)]
    assert [r.product_id for r in insights.review_vs_sales(totals).orderBy("product_id").collect()] == ["p1", "p3", "p9"]


def test_top_k_breaks_ties_by_key_and_ignores_null_category(spark):
    perf = spark.createDataFrame(
        [("z", 1, None), ("b", 1, dt.date(2018, 1, 2)), ("a", 1, None), (None, 9, dt.date(2018, 1, 2))],
        "product_category string, total_units_sold long, order_date date",
    )
    assert [r.product_category for r in insights.top_categories(perf, k=2).collect()] == ["a", "b"]


def test_reporting_order_positions(shop):
    cohorts = insights.in_reporting_order("cohort_retention", reporting.cohort_retention(shop["fact"]))
    rows = [(r.position, r.cohort_month, r.month_number) for r in cohorts.orderBy("position").collect()]
    assert rows == [
        (1, dt.date(1970, 1, 1), 0),
        (2, dt.date(2018, 1, 1), 0),
        (3, dt.date(2018, 1, 1), 1),
        (4, dt.date(2018, 3, 1), 0),
    ]
    revenue = insights.in_reporting_order("customer_revenue", reporting.customer_revenue(shop["fact"], shop["customers"]))
    assert [r.total_revenue for r in revenue.orderBy("position").collect()] == [80.75, 9.0, 0.0]
