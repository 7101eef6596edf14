"""How likely a new order is to arrive after the promised day."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bazaar.functions.dates import utc_date

#: Purchases of so many days before the cut-off are not learned from: those delivered by then are the fast ones.
SETTLING_DAYS = 60
#: A route's own deliveries weigh as much as those of all routes once there are so many.
ROUTE_WEIGHT = 200
#: Deliveries that took longer count as this many days.
LONGEST_DAYS = 365


def _late_shares(delivered: DataFrame, route: list[str]) -> DataFrame:
    """For each route and number of days: deliveries in all, and those that took longer.

    Deliveries are counted per number of days first, so a busy route costs no more than a quiet one.
    """
    counts = delivered.groupBy(*route, "days").agg(F.count(F.lit(1)).alias("n"))
    longer = Window.partitionBy(*route).orderBy(F.desc("days")).rowsBetween(Window.unboundedPreceding, -1)
    # the share holds from one number of days seen up to the next
    following = F.lead("days").over(Window.partitionBy(*route).orderBy("days"))
    held = counts.select(
        *route,
        "days",
        F.coalesce(F.sum("n").over(longer), F.lit(0)).alias("longer"),
        F.sum("n").over(Window.partitionBy(*route)).alias("all"),
        F.coalesce(following - 1, F.lit(LONGEST_DAYS)).alias("until"),
    )
    return held.select(*route, F.explode(F.sequence("days", "until")).alias("days"), "longer", "all")


def late_delivery_risk(orders: DataFrame, lines: DataFrame, customers: DataFrame, merchants: DataFrame, cut_off: dt.datetime) -> DataFrame:
    """Chance that each order purchased from ``cut_off`` on is delivered on a later day than promised.

    Learns how many days deliveries take, in all and per route (the states of the
    buyer and the first seller), from orders purchased and delivered before the
    cut-off.  The chance is the share of deliveries that took longer than the days
    promised, the route counting for more the more deliveries it has.  Only what is
    known at the purchase is used; ``was_late`` is what came of it, NULL if unknown.
    """
    placed, delivered, promised = (
        utc_date(F.col(c)) for c in ("order_purchase_timestamp", "order_delivered_customer_date", "order_estimated_delivery_date")
    )
    start = F.timestamp_seconds(F.lit(int(cut_off.timestamp())))
    sellers = lines.groupBy("order_id").agg(F.min("seller_id").alias("seller_id"))
    routed = (
        orders.join(customers.select("customer_id", F.col("customer_state").alias("buyer_state")), "customer_id", "left")
        .join(sellers, "order_id", "left")
        .join(merchants.select("seller_id", "seller_state"), "seller_id", "left")
        .withColumns({x: F.coalesce(x, F.lit("")) for x in ("buyer_state", "seller_state")})
    )
    settled = F.timestamp_seconds(F.lit(int(cut_off.timestamp()) - SETTLING_DAYS * 86400))
    days = F.least(F.greatest(F.datediff(delivered, placed), F.lit(0)), F.lit(LONGEST_DAYS)).alias("days")
    known = routed.where((F.col("order_purchase_timestamp") < settled) & (F.col("order_delivered_customer_date") < start)).select("buyer_state", "seller_state", days)
    route = ["buyer_state", "seller_state"]
    per_route = _late_shares(known, route)
    overall = _late_shares(known.withColumn("all_routes", F.lit(1)), ["all_routes"]).select("days", (F.col("longer") / F.col("all")).alias("share"))

    allowed = F.datediff(promised, placed)
    new = routed.where((F.col("order_purchase_timestamp") >= start) & F.col("order_estimated_delivery_date").isNotNull()).select(
        "order_id", *route, F.least(allowed, F.lit(LONGEST_DAYS)).alias("days"), (delivered > promised).alias("was_late")
    )
    # before the first number of days seen every delivery took longer
    share = F.when(F.col("days") < 0, F.lit(1.0)).otherwise(F.coalesce("share", F.lit(1.0)))
    own, total = F.coalesce("longer", F.col("all") * share, F.lit(0.0)), F.coalesce("all", F.lit(0))
    return new.join(F.broadcast(overall), "days", "left").join(per_route, [*route, "days"], "left").select(
        "order_id", ((own + ROUTE_WEIGHT * share) / (total + ROUTE_WEIGHT)).alias("late_risk"), "was_late"
    )
