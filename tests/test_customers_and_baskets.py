"""Pairs, medians, scores and forecasts with very uneven groups, against brute force.  All rows are made up."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter
from itertools import combinations
from statistics import median

import pytest
from pyspark.sql import functions as F

from bazaar.operators.backlog import order_backlog_daily
from bazaar.operators.baskets import products_bought_together
from bazaar.operators.forecast import category_units_forecast
from bazaar.operators.places import plain_name
from bazaar.operators.ranks import group_medians, score_limits
from bazaar.plans import reporting as jobs


def test_a_huge_basket_is_paired_in_parts(spark):
    draw = random.Random(3)
    baskets = {"huge": [f"p{i:04d}" for i in range(1500)]} | {f"o{i}": draw.choices([f"p{j:04d}" for j in range(40)], k=draw.randrange(1, 5)) for i in range(300)}
    rows = [(order, product) for order, products in baskets.items() for product in products] + [("huge", "p0000"), ("o1", None), (None, "p0001")]
    found = products_bought_together(spark.createDataFrame(rows, "order_id string, product_id string").repartition(4), split_products=100)
    pairs = Counter(pair for products in baskets.values() for pair in combinations(sorted(set(products)), 2))
    alone = Counter(product for products in baskets.values() for product in set(products))
    assert found.count() == len(pairs)
    for row in found.where("orders_together > 1 or product_b < 'p0050'").collect():
        a, b = row.product_a, row.product_b
        assert (row.orders_together, row.orders_a, row.orders_b) == (pairs[a, b], alone[a], alone[b])
        assert row.lift == pytest.approx(pairs[a, b] * len(baskets) / (alone[a] * alone[b]))


def test_medians_of_a_group_with_most_rows(spark):
    draw = random.Random(4)
    rows = [("hot" if i % 3 else draw.choice("abc"), round(draw.gauss(0, 5), 2) if i % 11 else None) for i in range(6000)] + [("none", None), (None, 2.0), (None, 4.0)]
    found = {r.key: r.value for r in group_medians(spark.createDataFrame(rows, "key string, value double"), ["key"], "value").collect()}
    groups = {key: [v for k, v in rows if k == key and v is not None] for key, _ in rows}
    assert found == {key: pytest.approx(median(values)) for key, values in groups.items() if values}


def test_equal_values_score_the_same(spark):
    values = [0] * 500 + [1] * 300 + list(range(2, 202))
    limits = score_limits(spark.createDataFrame([(v,) for v in values], "value long"), "value", 5)
    for value in set(values):
        worse = sum(v < value for v in values)
        assert 1 + sum(limit is not None and value >= limit for limit in limits) == 1 + 5 * worse // len(values)
    assert score_limits(spark.createDataFrame([], "value long"), "value", 5) == [None] * 4


def test_city_names_are_compared_without_accents(spark):
    names = ["  SÃO   Paulo ", "são paulo", "Łódź", "", " ", None, "Ålesund"]
    rows = spark.createDataFrame([(i, n) for i, n in enumerate(names)], "i int, name string").select("i", plain_name("name").alias("plain"))
    assert [r.plain for r in rows.orderBy("i").collect()] == ["sao paulo", "sao paulo", "łodz", None, None, None, "alesund"]


def test_an_order_waits_from_its_purchase_to_its_delivery(spark):
    at = lambda day: None if day is None else dt.datetime(2024, 1, day, 12, tzinfo=dt.timezone.utc)
    rows = [(" Delivered ", 1, 3, 2), ("shipped", 1, None, 2), ("created", 2, None, None), ("delivered", 2, 2, 1), ("delivered", 3, 2, 1),
            ("CANCELED", 1, None, 1), ("delivered", 1, None, 1), (None, 5, 9, 5), ("sent", None, 3, 1)]
    orders = spark.createDataFrame([(s, *map(at, days)) for s, *days in rows], "order_status string, order_purchase_timestamp timestamp,"
                                   " order_delivered_customer_date timestamp, order_estimated_delivery_date timestamp")  # fmt: skip
    found = [(r.day.day, *r[1:]) for r in order_backlog_daily(orders).orderBy("day").collect()]
    assert found == [(1, 2, 0, 2, 0), (2, 2, 2, 3, 2), (3, 1, 1, 2, 1), (4, 0, 0, 2, 1), (5, 1, 0, 3, 2)]
    assert order_backlog_daily(orders.where("false")).count() == 0


def errors(rows):
    """Summed error of the trial forecasts, and of repeating the month before the trial."""
    months = sorted({r.order_month for r in rows if r.actual_units is not None})
    return sum(abs(r.forecast_units - r.actual_units) for r in rows if r.order_month in months), months


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_forecasts_beat_the_last_month(spark, small_dir, size):
    monthly = jobs.category_monthly_units(spark, small_dir.replace("sf0.001", size)).persist()
    rows = category_units_forecast(monthly).collect()
    error, months = errors(rows)
    assert len(months) == 3 and len(rows) == 6 * len({r.product_category for r in rows})
    assert all(r.forecast_units >= 0 for r in rows)
    known = {(r.product_category, r.order_month): r.total_units_sold for r in monthly.collect()}
    before = (months[0] - dt.timedelta(days=1)).replace(day=1)
    actual = {(r.product_category, r.order_month): r.actual_units for r in rows if r.actual_units is not None}
    assert all(known.get(key, 0) == units for key, units in actual.items())
    naive = sum(abs(units - known.get((category, before), 0)) for (category, _), units in actual.items())
    print(size, error / naive)
    assert error <= (0.9 if sum(actual.values()) >= 5000 else 1) * naive
    assert sorted(map(tuple, category_units_forecast(monthly.orderBy(F.rand(1))).collect()), key=str) == sorted(map(tuple, rows), key=str)


def test_a_forecast_from_one_month_or_none(spark):
    one = spark.createDataFrame([(dt.date(2024, 5, 1), "toys", 7)], "order_month date, product_category string, total_units_sold long")
    rows = category_units_forecast(one).orderBy("order_month").collect()
    assert [(r.order_month.month, r.actual_units, r.forecast_units) for r in rows] == [(3, 0, 0), (4, 0, 0), (5, 7, 0), (6, None, 7), (7, None, 7), (8, None, 7)]
    assert category_units_forecast(one.where("false")).count() == 0
