"""Estimates stay within their stated error of the exact answers."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from bazaar.operators import approx, reporting
from bazaar.plans.reporting import SourceTables
from tests.conftest import data_root


def _medium():
    return os.path.join(data_root(), "sf0.01")


def test_cohort_retention_estimates_within_ten_percent(spark):
    fact = SourceTables(spark, _medium()).fact()
    exact = {(r.cohort_month, r.month_number): r for r in reporting.cohort_retention(fact).collect()}
    estimate = {(r.cohort_month, r.month_number): r for r in approx.cohort_retention_approx(fact).collect()}
    assert exact.keys() == estimate.keys()
    for key, e in exact.items():
        a = estimate[key]
        assert abs(a.total_customers - e.total_customers) <= 0.1 * e.total_customers
        assert abs(a.active_customers - e.active_customers) <= 0.1 * e.active_customers


def test_monthly_active_buyers_within_five_percent(spark):
    fact = SourceTables(spark, _medium()).fact()
    known = fact.where(F.col("customer_id").isNotNull())
    exact = {
        r[0]: (r[1], r[2])
        for r in known.groupBy(F.trunc(F.to_date("order_purchase_timestamp"), "month"))
        .agg(F.count_distinct("customer_id"), F.count(F.lit(1)))
        .collect()
    }
    for r in approx.monthly_active_buyers_approx(fact).collect():
        buyers, orders = exact[r.order_month]
        assert abs(r.buyers - buyers) <= 0.05 * buyers
        assert r.orders == orders


def test_top_products_estimate(spark):
    lines = SourceTables(spark, _medium()).raw("order_lines")
    known = lines.where(F.col("product_id").isNotNull())
    n = known.count()
    exact = {r.product_id: r["count"] for r in known.groupBy("product_id").count().collect()}
    top = approx.top_products_approx(lines).collect()
    assert len(top) == 10
    assert top[0].product_id == max(exact, key=exact.get)
    for r in top:
        assert abs(r.units - exact[r.product_id]) <= 0.001 * n
    tenth = sorted(exact.values(), reverse=True)[9]
    listed = {r.product_id for r in top}
    assert all(p in listed for p, c in exact.items() if c > tenth + 0.002 * n)
