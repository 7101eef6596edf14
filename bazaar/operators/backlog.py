"""Orders that wait for delivery, day by day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bazaar.functions.dates import utc_date
from bazaar.functions.parsing import strip_blanks, strip_blanks_sql
from bazaar.operators.staging import STAGE_ORDERS_SQL


def order_backlog_daily(orders: DataFrame) -> DataFrame:
    """Orders placed, delivered, open and overdue on each day from the first to the last purchase day.

    Left out are cancelled and unavailable orders, and delivered ones without a
    delivery time.  An order changes the number of open and of overdue orders on two
    days at most, so each becomes a few dated changes, summed per day before they
    meet; only the running totals see all days, one row each.
    """
    status = F.coalesce(F.lower(F.expr(strip_blanks("order_status"))), F.lit(""))
    placed, delivered, promised = (
        utc_date(F.col(c)) for c in ("order_purchase_timestamp", "order_delivered_customer_date", "order_estimated_delivery_date")
    )
    counted = orders.where(
        F.col("order_purchase_timestamp").isNotNull()
        & ~status.isin("canceled", "unavailable")
        & ~((status == "delivered") & F.col("order_delivered_customer_date").isNull())
    ).select(placed.alias("placed"), delivered.alias("delivered"), F.greatest(placed, promised).alias("late_from"), promised.alias("promised"))

    def waits(since: str):
        """Whether the order is still not delivered at the end of the day ``since``."""
        return F.col("delivered").isNull() | (F.col("delivered") > F.col(since))

    def change(day: str, **amounts):
        return F.struct(F.col(day).alias("day"), *[F.coalesce(amounts.get(x, F.lit(0)), F.lit(0)).alias(x) for x in ("placed", "delivered", "open", "overdue")])

    opened, late = waits("placed").cast("int"), (F.col("promised").isNotNull() & waits("late_from")).cast("int")
    changes = F.array(
        change("placed", placed=F.lit(1), open=opened),
        change("late_from", overdue=late),
        change("delivered", delivered=F.lit(1), open=-opened, overdue=-late),
    )
    sums = [F.sum(x).alias(x) for x in ("placed", "delivered", "open", "overdue")]
    daily = counted.select(F.explode(changes).alias("change")).select("change.*").where(F.col("day").isNotNull()).groupBy("day").agg(*sums)
    span = counted.agg(F.min("placed").alias("first"), F.max("placed").alias("last")).where(F.col("first").isNotNull())
    days = span.select(F.explode(F.sequence("first", "last")).alias("day"))
    so_far = Window.orderBy("day")
    number = lambda c: F.coalesce(F.col(c), F.lit(0)).cast("long")
    return days.join(daily, "day", "left").select(
        "day",
        number("placed").alias("placed"),
        number("delivered").alias("delivered"),
        F.sum(number("open")).over(so_far).alias("open_orders"),
        F.sum(number("overdue")).over(so_far).alias("overdue_orders"),
    )


# The same result as a DuckDB statement (tests compare the two)

ORDER_BACKLOG_DAILY_SQL = f"""
WITH staged AS ({STAGE_ORDERS_SQL})
, counted AS (SELECT CAST(order_purchase_timestamp AS DATE) AS p, CAST(order_delivered_customer_date AS DATE) AS d,
    CAST(order_estimated_delivery_date AS DATE) AS e, coalesce(lower({strip_blanks_sql('order_status')}), '') AS status FROM staged
  WHERE order_purchase_timestamp IS NOT NULL)
, kept AS (SELECT * FROM counted WHERE status NOT IN ('canceled', 'unavailable') AND NOT (status = 'delivered' AND d IS NULL))
, days AS (SELECT CAST(unnest(generate_series((SELECT min(p) FROM kept), (SELECT max(p) FROM kept), INTERVAL 1 DAY)) AS DATE) AS day)
SELECT day, count(*) FILTER (p = day) AS placed, count(*) FILTER (d = day) AS delivered,
  count(*) FILTER (p <= day AND (d IS NULL OR d > day)) AS open_orders,
  count(*) FILTER (p <= day AND (d IS NULL OR d > day) AND e <= day) AS overdue_orders
FROM days, kept GROUP BY day
"""
