"""Freight by distance band and between states on a few rows worked out by hand.

All rows are made up for the test.  Postcode A holds many points (a hot
key) plus one unparseable and one out-of-range point; postcode B lies one
degree of latitude north of A (about 111 km); postcode C has no points.
"""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from bazaar.functions.numeric import EARTH_RADIUS_KM, great_circle_km
from bazaar.operators import staging
from bazaar.operators.operations import freight_between_states, freight_by_distance, postcode_centroids
from bazaar.sources.registry import RAW_COLUMNS


def _raw(spark, table, rows):
    columns = RAW_COLUMNS[table]
    return spark.createDataFrame([tuple(r.get(c) for c in columns) for r in rows], ", ".join(f"{c} string" for c in columns))


@pytest.fixture(scope="module")
def tables(spark):
    points = [{"geolocation_zip_code_prefix": "A", "geolocation_lat": "0.0", "geolocation_lng": "0.0"}] * 50
    points += [
        {"geolocation_zip_code_prefix": "A", "geolocation_lat": "n/a", "geolocation_lng": "5.0"},
        {"geolocation_zip_code_prefix": "A", "geolocation_lat": "95.0", "geolocation_lng": "5.0"},
        {"geolocation_zip_code_prefix": "B", "geolocation_lat": "0.5", "geolocation_lng": "0.0"},
        {"geolocation_zip_code_prefix": "B", "geolocation_lat": "1.5", "geolocation_lng": "0.0"},
    ]
    sellers = [
        {"seller_id": "s1", "seller_zip_code_prefix": "A"},
        {"seller_id": "s2", "seller_zip_code_prefix": "B"},
        {"seller_id": "s3", "seller_zip_code_prefix": "C"},
    ]
    buyers = [{"customer_id": "c1", "customer_zip_code_prefix": "A"}, {"customer_id": "c2", "customer_zip_code_prefix": "C"}]
    orders = [
        {"order_id": "o1", "customer_id": "c1", "order_purchase_timestamp": "2023-01-05 10:00:00"},
        {"order_id": "o2", "customer_id": "c2", "order_purchase_timestamp": "2023-01-06 10:00:00"},
        {"order_id": "o3", "customer_id": "c_unknown", "order_purchase_timestamp": "2023-01-07 10:00:00"},
    ]

    def line(order, seller, price, freight):
        return {
            "order_id": order, "order_item_id": "1", "seller_id": seller, "price": price, "freight_value": freight,
            "shipping_limit_date": "2023-01-10 00:00:00",
        }

    lines = [
        line("o1", "s1", "10.00", "2.00"),
        line("o1", "s1", "10.00", "2.00"),  # an exact repeat counts once
        line("o1", "s1", "5.00", "n/a"),  # no freight value: out of the mean
        line("o1", "s2", "20.00", "7.50"),
        line("o1", "s3", "1.00", "1.00"),  # seller postcode without points
        line("o2", "s1", "1.00", "1.00"),  # buyer postcode without points
        line("o3", "s1", "1.00", "1.00"),  # unknown buyer record
        line("o_missing", "s1", "1.00", "1.00"),  # unknown order
        line("o1", "s_unknown", "1.00", "1.00"),  # unknown seller
    ]
    return {
        "orders": staging.stage_orders(_raw(spark, "order_headers", orders)),
        "items": staging.stage_order_items(_raw(spark, "order_lines", lines)),
        "customers": staging.stage_customers(_raw(spark, "buyer_records", buyers)),
        "sellers": _raw(spark, "merchants", sellers),
        "points": _raw(spark, "zip_points", points),
    }


def test_centroids_ignore_unreadable_and_out_of_range_points(tables):
    rows = {r["zip_code_prefix"]: (r["lat"], r["lng"]) for r in postcode_centroids(tables["points"]).collect()}
    assert rows == {"A": (0.0, 0.0), "B": (1.0, 0.0)}


def test_great_circle_distance(spark):
    row = spark.range(1).select(
        great_circle_km(F.lit(0.0), F.lit(0.0), F.lit(1.0), F.lit(0.0)).alias("degree"),
        great_circle_km(F.lit(10.0), F.lit(20.0), F.lit(10.0), F.lit(20.0)).alias("same"),
        great_circle_km(F.lit(0.0), F.lit(0.0), F.lit(0.0), F.lit(180.0)).alias("opposite"),
        great_circle_km(F.lit(None).cast("double"), F.lit(0.0), F.lit(0.0), F.lit(0.0)).alias("unknown"),
    ).first()
    assert row["degree"] == pytest.approx(EARTH_RADIUS_KM * math.pi / 180)
    assert row["same"] == 0.0
    assert row["opposite"] == pytest.approx(EARTH_RADIUS_KM * math.pi)
    assert row["unknown"] is None


def test_every_line_lands_in_one_band(tables):
    result = freight_by_distance(
        tables["orders"], tables["items"], tables["customers"], tables["sellers"], tables["points"]
    )
    rows = {r["distance_band_km"]: r.asDict() for r in result.collect()}
    assert set(rows) == {0, 100, None}
    assert rows[0] == {"distance_band_km": 0, "order_lines": 2, "total_price": 15.0, "total_freight": 2.0, "mean_freight": 2.0}
    assert rows[100] == {"distance_band_km": 100, "order_lines": 1, "total_price": 20.0, "total_freight": 7.5, "mean_freight": 7.5}
    assert rows[None] == {"distance_band_km": None, "order_lines": 5, "total_price": 5.0, "total_freight": 5.0, "mean_freight": 1.0}
    assert sum(r["order_lines"] for r in rows.values()) == 8


def test_band_width_is_a_parameter(tables):
    result = freight_by_distance(
        tables["orders"], tables["items"], tables["customers"], tables["sellers"], tables["points"], band_km=50
    )
    assert sorted((r["distance_band_km"] is None, r["distance_band_km"] or 0) for r in result.collect()) == [
        (False, 0), (False, 100), (True, 0)
    ]


def test_freight_between_states_keeps_unknown_states(spark):
    buyers = [{"customer_id": "c1", "customer_state": "SP"}, {"customer_id": "c2", "customer_state": None}]
    sellers = [{"seller_id": "s1", "seller_state": "RJ"}]
    orders = [{"order_id": "o1", "customer_id": "c1"}, {"order_id": "o2", "customer_id": "c2"}]
    lines = [
        {"order_id": "o1", "order_item_id": "1", "seller_id": "s1", "price": "10.00", "freight_value": "3.00"},
        {"order_id": "o1", "order_item_id": "2", "seller_id": "s1", "price": "5.00", "freight_value": "1.00"},
        {"order_id": "o2", "order_item_id": "1", "seller_id": "s1", "price": "2.00", "freight_value": "n/a"},
        {"order_id": "o_missing", "order_item_id": "1", "seller_id": "s_unknown", "price": "1.00", "freight_value": "1.00"},
    ]
    result = freight_between_states(
        staging.stage_orders(_raw(spark, "order_headers", orders)),
        staging.stage_order_items(_raw(spark, "order_lines", lines)),
        staging.stage_customers(_raw(spark, "buyer_records", buyers)),
        _raw(spark, "merchants", sellers),
    )
    rows = {(r["buyer_state"], r["seller_state"]): (r["order_lines"], r["total_price"], r["total_freight"], r["mean_freight"])
            for r in result.collect()}
    assert rows == {("SP", "RJ"): (2, 15.0, 4.0, 2.0), (None, "RJ"): (1, 2.0, 0.0, None), (None, None): (1, 1.0, 1.0, 1.0)}
