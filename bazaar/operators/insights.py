"""Dashboard analytics over the product performance table.

These are the calculations behind the dashboard's charts, kept as
distributed DataFrames: top categories and their monthly trend, the trend
pivoted by rank, per-product totals for the review-versus-sales chart and
its correlation, and ordered presentation with explicit positions.

Only values bounded by ``k`` are ever broadcast (the top-k category list),
and no result is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bazaar.functions.dates import date_to_timestamp, month_start
from bazaar.functions.numeric import stable
from bazaar.operators.reporting import PRICE_EXACT, PRODUCT_PERFORMANCE_SQL, MONTHLY_CATEGORY_REVENUE_SQL, with_ctes
from bazaar.session import ensure_checkpoint_dir

TOP_CATEGORIES = 5


def performance_detail(performance: DataFrame) -> DataFrame:
    """Product performance with ``order_date`` as a midnight UTC timestamp."""
    return performance.select(
        "product_id",
        date_to_timestamp(F.col("order_date")).alias("order_date"),
        "product_category",
        "total_units_sold",
        "total_revenue",
        "average_review_score",
    )


def top_k(df: DataFrame, measure: str, key: str, k: int, rank_col: str = "rank") -> DataFrame:
    """The ``k`` rows with the largest ``measure``, ties broken by ``key`` ascending.

    ``orderBy(...).limit(k)`` plans as a per-partition top-k followed by a
    merge of at most ``k`` rows per partition, so nothing unbounded reaches
    one task; the rank is numbered over those ``k`` rows.
    """
    best = df.orderBy(F.desc_nulls_last(measure), F.asc_nulls_last(key)).limit(k)
    order = Window.orderBy(F.desc_nulls_last(measure), F.asc_nulls_last(key))
    return best.select(F.row_number().over(order).cast("long").alias(rank_col), key, measure)


def category_month_units(performance: DataFrame) -> DataFrame:
    """Units per English category and month (NULL month for undated rows)."""
    return (
        performance.where(F.col("product_category").isNotNull())
        .groupBy("product_category", month_start(F.col("order_date")).alias("order_month"))
        .agg(F.sum("total_units_sold").alias("total_units_sold"))
    )


def _ranked(months: DataFrame, k: int) -> DataFrame:
    per_category = months.groupBy("product_category").agg(F.sum("total_units_sold").alias("total_units_sold"))
    return top_k(per_category, "total_units_sold", "product_category", k)


def ranked_top_categories(performance: DataFrame, k: int = TOP_CATEGORIES) -> DataFrame:
    """``rank``, ``product_category``, ``total_units_sold`` of the top ``k`` categories."""
    return _ranked(category_month_units(performance), k)


def top_categories(performance: DataFrame, k: int = TOP_CATEGORIES) -> DataFrame:
    """The ``k`` categories with the most units (undated rows count); ties by category text."""
    return ranked_top_categories(performance, k).select("product_category", "total_units_sold")


def _top_category_months(performance: DataFrame, k: int) -> DataFrame:
    """Months of the top ``k`` categories, carried along as a list (as long as the calendar) while these are ranked."""
    per_category = category_month_units(performance).groupBy("product_category").agg(
        F.sum("total_units_sold").alias("units"),
        F.collect_list(F.struct("order_month", "total_units_sold")).alias("months"),
    )
    order = [F.desc_nulls_last("units"), F.asc_nulls_last("product_category")]
    best = per_category.orderBy(*order).limit(k).withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    return best.select("rank", "product_category", F.inline("months")).where(F.col("order_month").isNotNull())


def top_category_trend(performance: DataFrame, k: int = TOP_CATEGORIES) -> DataFrame:
    """Monthly units of the top ``k`` categories; rows with a NULL date left out."""
    return _top_category_months(performance, k).select("order_month", "product_category", "total_units_sold")


def top_category_trend_wide(performance: DataFrame, k: int = TOP_CATEGORIES) -> DataFrame:
    """The top-category trend with one column per rank (``cat_1`` .. ``cat_k``).

    A cell is NULL when that category sold nothing that month or when fewer
    than that many categories exist.  Columns are named by rank, so the
    schema does not depend on the data, and no category list is collected.
    """
    months = _top_category_months(performance, k)
    return months.groupBy("order_month").agg(
        *[F.sum(F.when(F.col("rank") == i, F.col("total_units_sold"))).alias(f"cat_{i}") for i in range(1, k + 1)]
    )


def product_totals(performance: DataFrame) -> DataFrame:
    """Per product: summed units and revenue and its lifetime review score.

    Every day row of a product carries the same lifetime score, so their
    mean is that value; it is taken with ``max`` to keep it exact.
    """
    return (
        performance.where(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(
            F.sum("total_units_sold").alias("total_units_sold"),
            F.max("average_review_score").alias("average_review_score"),
            F.sum(F.col("total_revenue").cast(PRICE_EXACT)).cast("double").alias("total_revenue"),
        )
    )


def review_vs_sales(totals: DataFrame) -> DataFrame:
    """Products whose review score and units sold are both above zero."""
    return totals.where((F.col("average_review_score") > 0) & (F.col("total_units_sold") > 0))


def review_sales_correlation(points: DataFrame) -> DataFrame:
    """Count and Pearson correlation of review score with units sold.

    NULL with fewer than two products or when either measure is constant.
    """
    score = F.col("average_review_score")
    units = F.col("total_units_sold").cast("double")
    return points.agg(
        F.count(F.lit(1)).alias("products"),
        F.when(
            (F.count(F.lit(1)) >= 2) & (F.var_pop(score) > 0) & (F.var_pop(units) > 0),
            stable(F.corr(score, units)),
        ).alias("correlation"),
    )


def category_monthly_units(performance: DataFrame) -> DataFrame:
    """Monthly units and revenue for every English category (dated rows only)."""
    return (
        performance.where(F.col("product_category").isNotNull() & F.col("order_date").isNotNull())
        .groupBy(month_start(F.col("order_date")).alias("order_month"), "product_category")
        .agg(
            F.sum("total_units_sold").alias("total_units_sold"),
            F.sum(F.col("total_revenue").cast(PRICE_EXACT)).cast("double").alias("total_revenue"),
        )
    )


def with_positions(df: DataFrame, order: list, position_col: str = "position") -> DataFrame:
    """Sort ``df`` and number its rows 1..n in that order, without one-task windows.

    The rows are range-partitioned and sorted within partitions; partition
    ids and per-task row ids are fixed by a reliable checkpoint.  A small
    table of per-partition counts (one row per partition) gives each
    partition its offset, which is broadcast back.  The order must be total
    (include a unique tie-breaker) for the positions to be reproducible.
    """
    ensure_checkpoint_dir(df.sparkSession)
    sorted_rows = df.repartitionByRange(*order).sortWithinPartitions(*order)
    tagged = sorted_rows.withColumn("_part", F.spark_partition_id()).withColumn(
        "_row", F.monotonically_increasing_id()
    )
    stored = tagged.checkpoint(eager=True)
    counts = stored.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_row").alias("_first"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    position = F.col("_offset") + (F.col("_row") - F.col("_first")) + F.lit(1)
    return (
        stored.join(F.broadcast(offsets), "_part")
        .withColumn(position_col, position.cast(T.LongType()))
        .drop("_part", "_row", "_first", "_offset")
    )


# The order each reporting table is presented in, as (column, direction);
# NULLs sort last.  The leading keys are the reporting order; the trailing
# keys make it total, so positions are stable.
REPORTING_ORDER = {
    "customer_revenue": [("total_revenue", "desc"), ("customer_unique_id", "asc"), ("customer_state", "asc")],
    "monthly_category_revenue": [("order_month", "asc"), ("total_revenue", "desc"), ("product_category", "asc")],
    "product_performance": [("order_date", "asc"), ("product_category", "asc"), ("product_id", "asc")],
    "cohort_retention": [("cohort_month", "asc"), ("month_number", "asc")],
}


def in_reporting_order(table: str, df: DataFrame) -> DataFrame:
    """A reporting table with a leading ``position`` column in its reporting order."""
    order = [F.desc_nulls_last(c) if d == "desc" else F.asc_nulls_last(c) for c, d in REPORTING_ORDER[table]]
    return with_positions(df, order).select("position", *df.columns)


def monthly_category_revenue_in_order(revenue: DataFrame) -> DataFrame:
    """Monthly category revenue in reporting order with a ``position``.

    Order: month ascending, revenue descending with NULL last, category
    ascending (byte order).
    """
    return in_reporting_order("monthly_category_revenue", revenue)


# The same results as DuckDB statements (tests compare the two)

_PERF = with_ctes(perf=PRODUCT_PERFORMANCE_SQL)

PERFORMANCE_DETAIL_SQL = _PERF + """
SELECT product_id, CAST(order_date AS TIMESTAMP) AS order_date, product_category, total_units_sold,
  total_revenue, average_review_score FROM perf
"""

_TOP = """SELECT product_category, CAST(sum(total_units_sold) AS BIGINT) AS total_units_sold,
  row_number() OVER (ORDER BY sum(total_units_sold) DESC, product_category) AS rnk
  FROM perf WHERE product_category IS NOT NULL GROUP BY product_category
  ORDER BY sum(total_units_sold) DESC, product_category LIMIT 5"""

TOP_CATEGORIES_SQL = with_ctes(perf=PRODUCT_PERFORMANCE_SQL, top=_TOP) + """
SELECT product_category, total_units_sold FROM top
"""

_TREND = """SELECT CAST(date_trunc('month', p.order_date) AS DATE) AS order_month, p.product_category, t.rnk,
  CAST(sum(p.total_units_sold) AS BIGINT) AS total_units_sold
  FROM perf p JOIN top t ON p.product_category = t.product_category
  WHERE p.order_date IS NOT NULL GROUP BY 1, 2, 3"""

TOP_CATEGORY_TREND_SQL = with_ctes(perf=PRODUCT_PERFORMANCE_SQL, top=_TOP, trend=_TREND) + """
SELECT order_month, product_category, total_units_sold FROM trend
"""

TOP_CATEGORY_TREND_WIDE_SQL = with_ctes(perf=PRODUCT_PERFORMANCE_SQL, top=_TOP, trend=_TREND) + """
SELECT order_month,
""" + ",\n".join(
    f"  CAST(sum(CASE WHEN rnk = {i} THEN total_units_sold END) AS BIGINT) AS cat_{i}" for i in range(1, 6)
) + """
FROM trend GROUP BY order_month
"""

_TOTALS = """SELECT product_id, CAST(sum(total_units_sold) AS BIGINT) AS total_units_sold,
  max(average_review_score) AS average_review_score,
  CAST(sum(CAST(total_revenue AS DECIMAL(38, 6))) AS DOUBLE) AS total_revenue
  FROM perf WHERE product_id IS NOT NULL GROUP BY product_id"""

PRODUCT_TOTALS_SQL = with_ctes(perf=PRODUCT_PERFORMANCE_SQL, totals=_TOTALS) + "SELECT * FROM totals"

REVIEW_VS_SALES_SQL = with_ctes(perf=PRODUCT_PERFORMANCE_SQL, totals=_TOTALS) + """
SELECT * FROM totals WHERE average_review_score > 0 AND total_units_sold > 0
"""

REVIEW_SALES_CORRELATION_SQL = with_ctes(
    perf=PRODUCT_PERFORMANCE_SQL,
    totals=_TOTALS,
    pts="SELECT * FROM totals WHERE average_review_score > 0 AND total_units_sold > 0",
) + """
SELECT count(*) AS products,
  CASE WHEN count(*) >= 2 AND var_pop(average_review_score) > 0 AND var_pop(total_units_sold) > 0
    THEN round(corr(average_review_score, CAST(total_units_sold AS DOUBLE)), 10) END AS correlation
FROM pts
"""

CATEGORY_MONTHLY_UNITS_SQL = _PERF + """
SELECT CAST(date_trunc('month', order_date) AS DATE) AS order_month, product_category,
  CAST(sum(total_units_sold) AS BIGINT) AS total_units_sold,
  CAST(sum(CAST(total_revenue AS DECIMAL(38, 6))) AS DOUBLE) AS total_revenue
FROM perf WHERE product_category IS NOT NULL AND order_date IS NOT NULL GROUP BY 1, 2
"""

SORT_MARTS_SQL = with_ctes(m=MONTHLY_CATEGORY_REVENUE_SQL) + """
SELECT row_number() OVER (ORDER BY order_month ASC NULLS LAST, total_revenue DESC NULLS LAST,
  product_category ASC NULLS LAST) AS position, order_month, product_category, total_revenue
FROM m
"""

TOP_K_SQL = with_ctes(perf=PRODUCT_PERFORMANCE_SQL, totals=_TOTALS) + """
SELECT row_number() OVER (ORDER BY total_units_sold DESC, product_id) AS rank, product_id, total_units_sold
FROM totals ORDER BY total_units_sold DESC, product_id LIMIT 10
"""
