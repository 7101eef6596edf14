"""The order fact: one row per order with its main lifecycle times and total paid.

The fact is the base of customer revenue, monthly category revenue and
cohort retention.  Unknown times are filled with 1970-01-01 00:00:00 (the
``fill_times`` switch turns that off), an order without payments is paid 0.0,
and payments that name no order are dropped.  No status is filtered out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaar.functions.dates import fill_epoch, fill_epoch_sql
from bazaar.functions.money import strict_money_sql
from bazaar.operators.staging import STAGE_ORDERS_SQL

FACT_COLUMNS = (
    "order_id",
    "customer_id",
    "order_status",
    "order_purchase_timestamp",
    "order_approved_at",
    "order_delivered_customer_date",
    "total_amount",
)
FACT_TIME_COLUMNS = ("order_purchase_timestamp", "order_approved_at", "order_delivered_customer_date")


def payment_totals(staged_payments: DataFrame) -> DataFrame:
    """Exact total of the money value per order (``paid`` is a decimal).

    The aggregate is combined map-side, so an order with very many payment
    rows costs one row per task in the shuffle.
    """
    return staged_payments.groupBy("order_id").agg(F.sum("payment_value_dollars").alias("paid"))


def order_fact(staged_orders: DataFrame, staged_payments: DataFrame, fill_times: bool = True) -> DataFrame:
    """One row per staged order with its filled times and total paid."""
    fill = fill_epoch if fill_times else (lambda c: c)
    totals = payment_totals(staged_payments)
    return staged_orders.join(totals, "order_id", "left").select(
        "order_id",
        "customer_id",
        "order_status",
        *[fill(F.col(c)).alias(c) for c in FACT_TIME_COLUMNS],
        F.coalesce(F.col("paid").cast("double"), F.lit(0.0)).alias("total_amount"),
    )


def purchase_times(staged_orders: DataFrame, fill_times: bool = True) -> DataFrame:
    """The two fact columns that the reports need: ``order_id`` and purchase time.

    It gives the same rows and values as selecting those columns from
    ``order_fact``, without reading payments.
    """
    ts = F.col("order_purchase_timestamp")
    return staged_orders.select("order_id", (fill_epoch(ts) if fill_times else ts).alias("order_purchase_timestamp"))


# The same results as DuckDB statements (tests compare the two)


def order_fact_sql(fill_times: bool = True, money_mode: str = "round") -> str:
    """The order fact as a DuckDB query over the raw tables."""
    fill = fill_epoch_sql if fill_times else (lambda c: c)
    return f"""
WITH staged_orders AS ({STAGE_ORDERS_SQL}),
paid AS (
  SELECT order_id, sum({strict_money_sql('payment_value', mode=money_mode)}) AS paid
  FROM order_payments GROUP BY order_id
)
SELECT o.order_id, o.customer_id, o.order_status,
  {fill('o.order_purchase_timestamp')} AS order_purchase_timestamp,
  {fill('o.order_approved_at')} AS order_approved_at,
  {fill('o.order_delivered_customer_date')} AS order_delivered_customer_date,
  coalesce(CAST(p.paid AS DOUBLE), 0.0) AS total_amount
FROM staged_orders o LEFT JOIN paid p ON o.order_id = p.order_id
"""


ORDER_FACT_SQL = order_fact_sql()
ORDER_FACT_WITHOUT_FILL_SQL = order_fact_sql(fill_times=False)
ORDER_FACT_TRUNCATED_MONEY_SQL = order_fact_sql(money_mode="truncate")
