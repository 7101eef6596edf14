"""Estimates for very large inputs: distinct counts and frequent items.

* Distinct buyers use HyperLogLog++ (``approx_count_distinct``), whose
  per-group state is a fixed-size sketch merged map-side.
* Best-selling products use Spark's frequent-items sketch, which keeps a bounded
  number of product counters per task, whatever the number of products.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaar.functions.dates import months_between_starts, utc_month
from bazaar.functions.numeric import guarded_percentage
from bazaar.operators.insights import top_k
from bazaar.operators.reporting import cohort_members, member_months

# Relative standard deviation of the HyperLogLog++ estimates.
DISTINCT_RSD = 0.01
# Product counters of the frequent-items sketch.
HEAVY_HITTER_COUNTERS = 2000


def cohort_retention_approx(fact: DataFrame, member: str = "customer_id", rsd: float = DISTINCT_RSD) -> DataFrame:
    """Cohort retention with estimated distinct counts.

    Each member's cohort (first purchase month) is exact; the distinct
    members per cohort and per (cohort, month) are HyperLogLog estimates,
    so ``retention_rate`` may exceed 100 slightly.  Members are brought
    together once, as in the exact report.
    """
    active = cohort_members(member_months(fact, member))
    counts = active.groupBy("cohort_month", "active_month").agg(
        F.approx_count_distinct("member", rsd).alias("active_customers")
    )
    sizes = counts.where("active_month = cohort_month").select("cohort_month", F.col("active_customers").alias("total_customers"))
    offset = months_between_starts(F.col("cohort_month"), F.col("active_month"))
    rated = counts.withColumn("month_number", offset).join(sizes, "cohort_month")
    return rated.select(
        "cohort_month",
        "month_number",
        F.col("total_customers").cast("long").alias("total_customers"),
        F.col("active_customers").cast("long").alias("active_customers"),
        guarded_percentage(F.col("active_customers"), F.col("total_customers")).alias("retention_rate"),
    )


def monthly_active_buyers_approx(fact: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct buyer records and exact orders per filled purchase month."""
    return (
        fact.where(F.col("customer_id").isNotNull())
        .groupBy(utc_month(F.col("order_purchase_timestamp")).alias("order_month"))
        .agg(
            F.approx_count_distinct("customer_id", rsd).cast("long").alias("buyers"),
            F.count(F.lit(1)).alias("orders"),
        )
    )


def top_products_approx(lines: DataFrame, k: int = 10, counters: int = HEAVY_HITTER_COUNTERS) -> DataFrame:
    """Up to ``k`` best-selling products by line rows, with estimated counts."""
    counted = lines.where(F.col("product_id").isNotNull()).agg(F.expr(f"approx_top_k(product_id, {k}, {counters})").alias("found"))
    best = top_k(counted.select(F.inline("found").alias("key", "count")), "count", "key", k)
    return best.select(F.col("key").alias("product_id"), F.col("count").alias("units"))
