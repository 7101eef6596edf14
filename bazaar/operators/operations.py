"""Seller, fulfilment and payment reports.

* ``seller_monthly_revenue``  units, item revenue and freight per seller and
                              purchase month, with the seller's state;
* ``delivery_delay_monthly``  per purchase month, how many orders were
                              delivered, how many after their estimated
                              date, and the mean days from purchase to
                              delivery;
* ``freight_by_distance``     order lines, price and freight per band of
                              distance between the buyer's and the seller's
                              postcode, from the mean position of each
                              postcode's points;
* ``freight_between_states``  order lines, price and freight per pair of
                              buyer state and seller state;
* ``payment_mix_monthly``     payments, orders, value and mean instalments
                              per purchase month and payment type;
* ``seller_delivery_performance``  per seller, orders, delivered orders,
                              late deliveries and mean delivery days;
* ``review_response_monthly`` per month of review creation, reviews, their
                              mean score and the mean hours until answered.

One seller may carry a twelfth of all lines, so lines are summed per
(seller, month) before the seller lookup.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bazaar.functions.dates import utc_date, utc_month
from bazaar.functions.numeric import STABLE_DECIMALS, great_circle_km, great_circle_km_sql, stable
from bazaar.functions.money import strict_money, strict_money_sql
from bazaar.functions.parsing import parse_double, parse_double_sql, parse_integer, parse_integer_sql
from bazaar.operators.order_fact import ORDER_FACT_SQL
from bazaar.operators.reporting import exact_price, with_ctes
from bazaar.operators.staging import STAGE_ORDER_ITEMS_SQL, STAGE_ORDERS_SQL, STAGE_REVIEWS_SQL

_SECONDS_PER_DAY = 86400.0
_SECONDS_PER_HOUR = 3600.0


def _priced_lines(items: DataFrame) -> DataFrame:
    """Order lines with exact price and freight.

    Rows equal in order and line number are copies.  Callers drop them with
    ``distinct`` after their join on ``order_id``, which then needs no further
    exchange.
    """
    return items.select(
        "order_id",
        "order_item_id",
        "seller_id",
        exact_price("price").alias("price"),
        exact_price("freight_value").alias("freight"),
    )


def seller_monthly_revenue(purchases: DataFrame, items: DataFrame, sellers: DataFrame) -> DataFrame:
    """Units, item revenue and freight per seller and filled purchase month.

    ``purchases`` holds ``order_id`` and the filled purchase time of the
    order fact.  Lines of unknown orders drop; a repeated line row counts once.
    ``seller_state`` is NULL for a seller missing from the seller table.
    Revenue and freight are exact sums of the parsed values, 0 when none.
    """
    months = purchases.select("order_id", utc_month(F.col("order_purchase_timestamp")).alias("order_month"))
    per_seller = (
        _priced_lines(items)
        .join(months, "order_id")
        .distinct()
        .groupBy("seller_id", "order_month")
        .agg(
            F.count(F.lit(1)).alias("units_sold"),
            F.sum("price").alias("item_revenue"),
            F.sum("freight").alias("freight_revenue"),
        )
    )
    return per_seller.join(sellers.select("seller_id", "seller_state"), "seller_id", "left").select(
        "seller_id",
        "order_month",
        "seller_state",
        "units_sold",
        F.coalesce(F.col("item_revenue"), F.lit(0)).cast("double").alias("item_revenue"),
        F.coalesce(F.col("freight_revenue"), F.lit(0)).cast("double").alias("freight_revenue"),
    )


def delivery_delay_monthly(orders: DataFrame) -> DataFrame:
    """Delivery counts and mean delivery time per purchase month.

    Orders with an unparseable purchase time are left out.  An order is
    delivered when its delivery time is known, and late when it was
    delivered on a later UTC day than its estimated delivery date.  The
    mean is the exact sum of seconds divided once by delivered orders times
    86,400.
    """
    purchase = F.col("order_purchase_timestamp")
    delivered = F.col("order_delivered_customer_date")
    seconds = F.unix_seconds(delivered) - F.unix_seconds(purchase)
    late = delivered.isNotNull() & (utc_date(delivered) > utc_date(F.col("order_estimated_delivery_date")))
    return (
        orders.where(purchase.isNotNull())
        .groupBy(utc_month(purchase).alias("order_month"))
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.count(delivered).alias("delivered_orders"),
            F.count_if(late).alias("late_deliveries"),
            (F.sum(seconds) / (F.count(seconds) * F.lit(_SECONDS_PER_DAY))).alias("mean_delivery_days"),
        )
    )


def postcode_centroids(points: DataFrame) -> DataFrame:
    """Mean latitude and longitude per postcode prefix.

    Points whose coordinates do not parse, or lie outside -90..90 degrees of
    latitude or -180..180 of longitude, are ignored; a prefix without a
    valid point has no row.  One prefix may hold a large share of all
    points, so the means are combined per task before the shuffle.  They
    are rounded so that they do not depend on the order partitions were
    combined in.
    """
    located = points.select(
        F.col("geolocation_zip_code_prefix").alias("zip_code_prefix"),
        parse_double("geolocation_lat").alias("lat"),
        parse_double("geolocation_lng").alias("lng"),
    ).where(F.col("lat").between(-90.0, 90.0) & F.col("lng").between(-180.0, 180.0))
    return located.groupBy("zip_code_prefix").agg(
        stable(F.avg("lat")).alias("lat"), stable(F.avg("lng")).alias("lng")
    )


def lines_by_buyer_and_seller(
    orders: DataFrame, items: DataFrame, customers: DataFrame, buyer_key: str, sellers: DataFrame, seller_key: str
) -> DataFrame:
    """Order lines, exact price and freight per (buyer attribute, seller attribute).

    ``buyer_key`` is a column of ``customers`` (one row per ``customer_id``)
    and ``seller_key`` one of ``sellers`` (one row per ``seller_id``).  A
    repeated line row counts once; an unknown order, buyer record or seller
    gives a NULL key.  Returns ``order_lines``, ``price``, ``freight`` (decimal sums)
    and ``freight_values`` (lines with a freight value).

    The buyer attribute is attached per order first (orders joined to buyer
    records), so the lines, the largest input, are shuffled once on
    ``order_id`` and summed per (buyer attribute, seller) inside each task
    before the next shuffle.
    """
    buyer = orders.select("order_id", "customer_id").join(
        customers.select("customer_id", buyer_key), "customer_id", "left"
    )
    per_seller = (
        _priced_lines(items)
        .join(buyer.select("order_id", buyer_key), "order_id", "left")
        .distinct()
        .groupBy(buyer_key, "seller_id")
        .agg(
            F.count(F.lit(1)).alias("order_lines"),
            F.sum("price").alias("price"),
            F.sum("freight").alias("freight"),
            F.count("freight").alias("freight_values"),
        )
    )
    return (
        per_seller.join(sellers.select("seller_id", seller_key), "seller_id", "left")
        .groupBy(buyer_key, seller_key)
        .agg(
            F.sum("order_lines").alias("order_lines"),
            F.sum("price").alias("price"),
            F.sum("freight").alias("freight"),
            F.sum("freight_values").alias("freight_values"),
        )
    )


def _freight_totals(freight_values: Column) -> list[Column]:
    return [
        F.sum("order_lines").alias("order_lines"),
        F.coalesce(F.sum("price"), F.lit(0)).cast("double").alias("total_price"),
        F.coalesce(F.sum("freight"), F.lit(0)).cast("double").alias("total_freight"),
        F.when(freight_values > 0, F.sum("freight").cast("double") / freight_values).alias("mean_freight"),
    ]


def freight_by_distance(
    orders: DataFrame,
    items: DataFrame,
    customers: DataFrame,
    sellers: DataFrame,
    points: DataFrame,
    band_km: int = 100,
) -> DataFrame:
    """Order lines, price and freight per band of buyer-to-seller distance.

    The distance is the great-circle distance between the centroids of the
    buyer's and the seller's postcode prefixes.  ``distance_band_km`` is the
    band's lower bound (0, ``band_km``, ...).  A repeated line row counts once;
    a line whose order, buyer record, seller or either postcode position is
    unknown falls in the NULL band.  Price and freight are exact sums of the
    parsed values, 0 when none; ``mean_freight`` is over lines with a freight
    value.

    Plan: the buyer postcode is attached per order first (orders joined to
    buyer records), so the order lines, the largest input, are shuffled once
    on ``order_id`` and summed per (buyer postcode, seller) inside each task
    before the next shuffle.  Everything after that is keyed by postcode
    pairs, whose number does not grow with the number of lines.
    """
    per_pair = lines_by_buyer_and_seller(
        orders, items, customers.withColumnRenamed("customer_zip_code_prefix", "buyer_zip"), "buyer_zip",
        sellers.withColumnRenamed("seller_zip_code_prefix", "seller_zip"), "seller_zip",
    )
    centroids = postcode_centroids(points)
    buyer_at = centroids.select(
        F.col("zip_code_prefix").alias("buyer_zip"), F.col("lat").alias("buyer_lat"), F.col("lng").alias("buyer_lng")
    )
    seller_at = centroids.select(
        F.col("zip_code_prefix").alias("seller_zip"), F.col("lat").alias("seller_lat"), F.col("lng").alias("seller_lng")
    )
    distance = great_circle_km(F.col("buyer_lat"), F.col("buyer_lng"), F.col("seller_lat"), F.col("seller_lng"))
    band = (F.floor(distance / F.lit(float(band_km))) * F.lit(band_km)).cast("bigint")
    return (
        per_pair.join(buyer_at, "buyer_zip", "left")
        .join(seller_at, "seller_zip", "left")
        .groupBy(band.alias("distance_band_km"))
        .agg(*_freight_totals(F.sum("freight_values")))
    )


def freight_between_states(orders: DataFrame, items: DataFrame, customers: DataFrame, sellers: DataFrame) -> DataFrame:
    """Order lines, price and freight per (buyer state, seller state).

    A repeated line row counts once; an unknown order, buyer record or seller,
    or a NULL state, gives a NULL state.  Price and freight are exact sums,
    0 when none; ``mean_freight`` is over lines with a freight value.  The
    plan is that of ``lines_by_buyer_and_seller``; the result has one row per
    state pair.
    """
    per_pair = lines_by_buyer_and_seller(
        orders, items, customers.withColumnRenamed("customer_state", "buyer_state"), "buyer_state",
        sellers, "seller_state",
    )
    return per_pair.groupBy("buyer_state", "seller_state").agg(*_freight_totals(F.sum("freight_values")))


def payment_mix_monthly(purchases: DataFrame, raw_payments: DataFrame) -> DataFrame:
    """Payments, orders, value and mean instalments per month and payment type.

    ``purchases`` holds ``order_id`` and the filled purchase time of the
    order fact; payments of an order it lacks form the NULL month.  A repeated
    payment row counts once (the order fact's total counts every row).  ``orders`` counts
    distinct orders paying with that type; ``mean_instalments`` is over
    payments whose instalment count parses.  A payment value that is not an
    amount fails the job, as in staging.

    Plan: payments are shuffled once, on ``order_id``, for the month lookup;
    the per-order step groups on keys that include ``order_id``, so it reuses
    that partitioning, and the last step is combined per task before its
    small shuffle.
    """
    payments = raw_payments.select(
        "order_id",
        "payment_sequential",
        "payment_type",
        strict_money("payment_value", what="payment_value").alias("value"),
        parse_integer("payment_installments").alias("instalments"),
    )
    months = purchases.select("order_id", utc_month(F.col("order_purchase_timestamp")).alias("order_month"))
    per_order = (
        payments.join(months, "order_id", "left")
        .distinct()
        .groupBy("order_month", "payment_type", "order_id")
        .agg(
            F.count(F.lit(1)).alias("payments"),
            F.sum("value").alias("value"),
            F.sum("instalments").alias("instalments"),
            F.count("instalments").alias("instalment_values"),
        )
    )
    instalment_values = F.sum("instalment_values")
    return per_order.groupBy("order_month", "payment_type").agg(
        F.sum("payments").alias("payments"),
        F.count(F.lit(1)).alias("orders"),
        F.coalesce(F.sum("value"), F.lit(0)).cast("double").alias("total_value"),
        F.when(instalment_values > 0, stable(F.sum("instalments").cast("double") / instalment_values)).alias(
            "mean_instalments"
        ),
    )


def seller_delivery_performance(orders: DataFrame, items: DataFrame, sellers: DataFrame) -> DataFrame:
    """Orders, deliveries, late deliveries and mean delivery days per seller.

    An order counts once for each seller with a line in it, however many
    lines that is; an order missing from ``orders`` counts as not
    delivered.  Delivered and late follow ``delivery_delay_monthly``; the
    mean is over orders whose purchase and delivery times are both known.
    ``seller_state`` is NULL for a seller missing from the seller table.

    Plan: lines are shuffled once, on ``order_id``, to meet their order; the
    (seller, order) step groups on keys containing ``order_id`` and adds no
    exchange; the per-seller sums are combined per task, so a seller with a
    large share of all lines costs one row per task in the last shuffle.
    """
    delivered = F.col("order_delivered_customer_date")
    timed = orders.select(
        "order_id",
        delivered.isNotNull().alias("delivered"),
        (delivered.isNotNull() & (utc_date(delivered) > utc_date(F.col("order_estimated_delivery_date")))).alias(
            "late"
        ),
        (F.unix_seconds(delivered) - F.unix_seconds(F.col("order_purchase_timestamp"))).alias("seconds"),
    )
    per_order = (
        items.select("order_id", "seller_id")
        .join(timed, "order_id", "left")
        .groupBy("seller_id", "order_id")
        .agg(
            F.max(F.coalesce(F.col("delivered"), F.lit(False))).alias("delivered"),
            F.max(F.coalesce(F.col("late"), F.lit(False))).alias("late"),
            F.max("seconds").alias("seconds"),
        )
    )
    per_seller = per_order.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(F.col("delivered")).alias("delivered_orders"),
        F.count_if(F.col("late")).alias("late_deliveries"),
        (F.sum("seconds") / (F.count("seconds") * F.lit(_SECONDS_PER_DAY))).alias("mean_delivery_days"),
    )
    return per_seller.join(sellers.select("seller_id", "seller_state"), "seller_id", "left").select(
        "seller_id", "seller_state", "orders", "delivered_orders", "late_deliveries", "mean_delivery_days"
    )


def review_response_monthly(reviews: DataFrame) -> DataFrame:
    """Reviews, mean score and mean hours to answer per month of creation.

    A review is one (``order_id``, ``review_id``) pair, however many times
    the export repeats it.  Reviews whose creation time does not parse form
    the NULL month.  ``mean_score`` is over reviews with a readable score
    (no range check, as in staging); ``mean_answer_hours`` over reviews with
    both times known, as the exact sum of seconds divided once.

    Plan: repeats are collapsed by a group on the review key, combined per
    task before its shuffle, so a review repeated many times costs one row
    per task; the monthly sums are combined per task as well.
    """
    created = F.col("review_creation_date")
    answered = F.col("review_answer_timestamp")
    per_review = reviews.groupBy("order_id", "review_id").agg(
        F.max("review_score").alias("score"), F.max(created).alias("created"), F.max(answered).alias("answered")
    )
    seconds = F.unix_seconds(F.col("answered")) - F.unix_seconds(F.col("created"))
    scored = F.count("score")
    return per_review.groupBy(utc_month(F.col("created")).alias("review_month")).agg(
        F.count(F.lit(1)).alias("reviews"),
        scored.alias("scored_reviews"),
        F.when(scored > 0, stable(F.sum("score").cast("double") / scored)).alias("mean_score"),
        F.count("answered").alias("answered_reviews"),
        (F.sum(seconds) / (F.count(seconds) * F.lit(_SECONDS_PER_HOUR))).alias("mean_answer_hours"),
    )


# The same results as DuckDB statements (tests compare the two)

_LINES_ONCE_SQL = f"SELECT DISTINCT * FROM ({STAGE_ORDER_ITEMS_SQL})"

SELLER_MONTHLY_REVENUE_SQL = with_ctes(fact=ORDER_FACT_SQL, i=_LINES_ONCE_SQL) + """
SELECT i.seller_id, CAST(date_trunc('month', f.order_purchase_timestamp) AS DATE) AS order_month,
  m.seller_state, count(*) AS units_sold,
  CAST(coalesce(sum(TRY_CAST(i.price AS DECIMAL(38, 6))), 0) AS DOUBLE) AS item_revenue,
  CAST(coalesce(sum(TRY_CAST(i.freight_value AS DECIMAL(38, 6))), 0) AS DOUBLE) AS freight_revenue
FROM i JOIN fact f ON i.order_id = f.order_id
LEFT JOIN merchants m ON i.seller_id = m.seller_id
GROUP BY 1, 2, 3
"""

DELIVERY_DELAY_MONTHLY_SQL = with_ctes(o=STAGE_ORDERS_SQL) + """
SELECT CAST(date_trunc('month', order_purchase_timestamp) AS DATE) AS order_month,
  count(*) AS orders,
  count(order_delivered_customer_date) AS delivered_orders,
  CAST(count_if(order_delivered_customer_date IS NOT NULL
    AND CAST(order_delivered_customer_date AS DATE) > CAST(order_estimated_delivery_date AS DATE)) AS BIGINT) AS late_deliveries,
  CAST(sum(epoch(order_delivered_customer_date) - epoch(order_purchase_timestamp)) AS DOUBLE)
    / (count(epoch(order_delivered_customer_date) - epoch(order_purchase_timestamp)) * CAST(86400 AS DOUBLE))
    AS mean_delivery_days
FROM o WHERE order_purchase_timestamp IS NOT NULL
GROUP BY 1
"""

# Line by line, without the per-postcode sums of the Spark plan; for the
# default band width of 100 km.
FREIGHT_BY_DISTANCE_SQL = with_ctes(
    i=_LINES_ONCE_SQL,
    centroid=(
        "SELECT zip_code_prefix, "
        f"round(avg(lat), {STABLE_DECIMALS}) AS lat, round(avg(lng), {STABLE_DECIMALS}) AS lng "
        "FROM (SELECT geolocation_zip_code_prefix AS zip_code_prefix, "
        f"{parse_double_sql('geolocation_lat')} AS lat, {parse_double_sql('geolocation_lng')} AS lng "
        "FROM zip_points) "
        "WHERE lat BETWEEN -90.0 AND 90.0 AND lng BETWEEN -180.0 AND 180.0 GROUP BY zip_code_prefix"
    ),
) + f"""
SELECT CAST(floor({great_circle_km_sql('cb.lat', 'cb.lng', 'cs.lat', 'cs.lng')} / 100.0) * 100 AS BIGINT)
    AS distance_band_km,
  count(*) AS order_lines,
  CAST(coalesce(sum(TRY_CAST(i.price AS DECIMAL(38, 6))), 0) AS DOUBLE) AS total_price,
  CAST(coalesce(sum(TRY_CAST(i.freight_value AS DECIMAL(38, 6))), 0) AS DOUBLE) AS total_freight,
  CAST(sum(TRY_CAST(i.freight_value AS DECIMAL(38, 6))) AS DOUBLE)
    / NULLIF(count(TRY_CAST(i.freight_value AS DECIMAL(38, 6))), 0) AS mean_freight
FROM i
LEFT JOIN order_headers o ON i.order_id = o.order_id
LEFT JOIN buyer_records b ON o.customer_id = b.customer_id
LEFT JOIN merchants m ON i.seller_id = m.seller_id
LEFT JOIN centroid cb ON cb.zip_code_prefix = b.customer_zip_code_prefix
LEFT JOIN centroid cs ON cs.zip_code_prefix = m.seller_zip_code_prefix
GROUP BY 1
"""

PAYMENT_MIX_MONTHLY_SQL = with_ctes(
    fact=ORDER_FACT_SQL,
    p=(
        "SELECT DISTINCT order_id, payment_sequential, payment_type, "
        f"{strict_money_sql('payment_value')} AS value, "
        f"{parse_integer_sql('payment_installments')} AS instalments FROM order_payments"
    ),
) + f"""
SELECT CAST(date_trunc('month', f.order_purchase_timestamp) AS DATE) AS order_month, p.payment_type,
  count(*) AS payments, count(DISTINCT p.order_id) AS orders,
  CAST(coalesce(sum(p.value), 0) AS DOUBLE) AS total_value,
  round(CAST(sum(p.instalments) AS DOUBLE) / NULLIF(count(p.instalments), 0), {STABLE_DECIMALS}) AS mean_instalments
FROM p LEFT JOIN fact f ON p.order_id = f.order_id
GROUP BY 1, 2
"""

SELLER_DELIVERY_PERFORMANCE_SQL = with_ctes(
    o=STAGE_ORDERS_SQL, l="SELECT DISTINCT order_id, seller_id FROM order_lines"
) + """
SELECT l.seller_id, m.seller_state, count(*) AS orders,
  count(o.order_delivered_customer_date) AS delivered_orders,
  CAST(count_if(o.order_delivered_customer_date IS NOT NULL
    AND CAST(o.order_delivered_customer_date AS DATE) > CAST(o.order_estimated_delivery_date AS DATE)) AS BIGINT)
    AS late_deliveries,
  CAST(sum(epoch(o.order_delivered_customer_date) - epoch(o.order_purchase_timestamp)) AS DOUBLE)
    / (count(epoch(o.order_delivered_customer_date) - epoch(o.order_purchase_timestamp)) * CAST(86400 AS DOUBLE))
    AS mean_delivery_days
FROM l LEFT JOIN o ON l.order_id = o.order_id
LEFT JOIN merchants m ON l.seller_id = m.seller_id
GROUP BY 1, 2
"""

REVIEW_RESPONSE_MONTHLY_SQL = with_ctes(
    r=STAGE_REVIEWS_SQL,
    one=(
        "SELECT order_id, review_id, max(review_score) AS score, max(review_creation_date) AS created, "
        "max(review_answer_timestamp) AS answered FROM r GROUP BY order_id, review_id"
    ),
) + f"""
SELECT CAST(date_trunc('month', created) AS DATE) AS review_month,
  count(*) AS reviews, count(score) AS scored_reviews,
  round(CAST(sum(score) AS DOUBLE) / NULLIF(count(score), 0), {STABLE_DECIMALS}) AS mean_score,
  count(answered) AS answered_reviews,
  CAST(sum(epoch(answered) - epoch(created)) AS DOUBLE)
    / (count(epoch(answered) - epoch(created)) * CAST(3600 AS DOUBLE)) AS mean_answer_hours
FROM one
GROUP BY 1
"""

FREIGHT_BETWEEN_STATES_SQL = with_ctes(i=_LINES_ONCE_SQL) + """
SELECT b.customer_state AS buyer_state, m.seller_state,
  count(*) AS order_lines,
  CAST(coalesce(sum(TRY_CAST(i.price AS DECIMAL(38, 6))), 0) AS DOUBLE) AS total_price,
  CAST(coalesce(sum(TRY_CAST(i.freight_value AS DECIMAL(38, 6))), 0) AS DOUBLE) AS total_freight,
  CAST(sum(TRY_CAST(i.freight_value AS DECIMAL(38, 6))) AS DOUBLE)
    / NULLIF(count(TRY_CAST(i.freight_value AS DECIMAL(38, 6))), 0) AS mean_freight
FROM i
LEFT JOIN order_headers o ON i.order_id = o.order_id
LEFT JOIN buyer_records b ON o.customer_id = b.customer_id
LEFT JOIN merchants m ON i.seller_id = m.seller_id
GROUP BY 1, 2
"""
