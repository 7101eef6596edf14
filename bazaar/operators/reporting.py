"""Reporting tables built on the order fact and the staged tables.

* ``customer_revenue``          lifetime orders and spend per person and state
* ``monthly_category_revenue``  item revenue per purchase month and English label
* ``product_performance``       daily units and revenue per product, with a
                                lifetime review score weighted by units
* ``cohort_retention``          share of each first-purchase cohort active n
                                months later

Plans are written for skewed keys: rows are aggregated on the finest useful
grain before they meet a join on a key that may be hot (a product that
carries a tenth of all lines, a person with thousands of records), so the
hot key is combined map-side instead of being shuffled row by row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bazaar.functions.dates import months_between_starts, utc_date, utc_month
from bazaar.functions.numeric import guarded_percentage, non_null_key, stable
from bazaar.operators.order_fact import ORDER_FACT_SQL, ORDER_FACT_WITHOUT_FILL_SQL
from bazaar.operators.staging import STAGE_ORDER_ITEMS_SQL, STAGE_ORDERS_SQL, STAGE_REVIEWS_SQL

# Prices are summed exactly as decimals with this many places.
PRICE_EXACT = T.DecimalType(38, 6)
# Fact totals are cent amounts; summed exactly as decimals.
CENTS_EXACT = T.DecimalType(38, 2)


def exact_price(col: str = "price") -> F.Column:
    """A price as an exact decimal.  One of 10^32 or more, which has no such form, fails the job."""
    too_large = F.raise_error(F.concat(F.lit(f"{col} is too large: "), F.col(col).cast("string"))).cast(PRICE_EXACT)
    return F.coalesce(F.col(col).try_cast(PRICE_EXACT), F.when(F.col(col).isNotNull(), too_large))


# customer revenue -----------------------------------------------------------


def _fact_per_customer(fact: DataFrame) -> DataFrame:
    """Per buyer record: first and last purchase, order count and exact spend."""
    return fact.groupBy("customer_id").agg(
        F.min("order_purchase_timestamp").alias("first_order_date"),
        F.max("order_purchase_timestamp").alias("last_order_date"),
        F.count("order_id").alias("number_of_orders"),
        F.sum(F.col("total_amount").cast(CENTS_EXACT)).alias("revenue"),
    )


def customer_revenue(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Lifetime orders and spend per (person, state).

    Orders are joined to buyer records on ``customer_id``; orders with an
    unknown or NULL customer and records without orders drop out.  A NULL
    person id becomes empty text, so unknown people form one row per state;
    a NULL state is its own group.  Revenue is the payments total.
    """
    records = customers.select("customer_id", "customer_unique_id", "customer_state")
    joined = _fact_per_customer(fact).join(records, "customer_id")
    return joined.groupBy(
        non_null_key(F.col("customer_unique_id")).alias("customer_unique_id"), "customer_state"
    ).agg(
        F.min("first_order_date").alias("first_order_date"),
        F.max("last_order_date").alias("last_order_date"),
        F.sum("number_of_orders").alias("number_of_orders"),
        F.sum("revenue").cast("double").alias("total_revenue"),
    )


def customer_revenue_by_person(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Lifetime orders and spend per person across all states and records.

    ``states`` counts the distinct non-NULL states of the person's matched
    records; people with a NULL id are left out.
    """
    records = customers.select("customer_id", "customer_unique_id", "customer_state").where(
        F.col("customer_unique_id").isNotNull()
    )
    joined = _fact_per_customer(fact).join(records, "customer_id")
    return joined.groupBy("customer_unique_id").agg(
        F.count_distinct("customer_state").alias("states"),
        F.min("first_order_date").alias("first_order_date"),
        F.max("last_order_date").alias("last_order_date"),
        F.sum("number_of_orders").alias("number_of_orders"),
        F.sum("revenue").cast("double").alias("total_revenue"),
    )


def multi_state_people(revenue: DataFrame) -> DataFrame:
    """People whose customer revenue rows span two or more known states."""
    known = revenue.where((F.col("customer_unique_id") != "") & F.col("customer_state").isNotNull())
    return (
        known.groupBy("customer_unique_id")
        .agg(
            F.count(F.lit(1)).alias("states"),
            F.sum("number_of_orders").alias("number_of_orders"),
            F.sum(F.col("total_revenue").cast(CENTS_EXACT)).cast("double").alias("total_revenue"),
        )
        .where(F.col("states") >= 2)
    )


# monthly category revenue ---------------------------------------------------


def labelled_products(products: DataFrame, translations: DataFrame, how: str = "inner") -> DataFrame:
    """Product id with its English category label, matched on exact text."""
    return products.select("product_id", "product_category_name").join(
        translations.select("product_category_name", "product_category_name_english"),
        "product_category_name",
        how,
    )


def monthly_category_revenue(purchases: DataFrame, items: DataFrame, products: DataFrame, translations: DataFrame) -> DataFrame:
    """Item revenue per purchase month and English category label.

    ``purchases`` holds ``order_id`` and the (filled) purchase time, as in
    the order fact.  Every line row counts; lines of unknown products or
    untranslated categories drop; lines of orders whose purchase time is
    NULL drop.  Revenue is the exact sum of the parsed prices, NULL when
    every price in the group is NULL; freight is not included.

    Lines are first summed per (product, month), which shrinks a hot
    product to one row per month before the product lookup.
    """
    months = purchases.select("order_id", utc_month(F.col("order_purchase_timestamp")).alias("order_month"))
    lines = items.select("order_id", "product_id", exact_price().alias("price_exact"))
    per_product = (
        months.join(lines, "order_id")
        .where(F.col("order_month").isNotNull())
        .groupBy("product_id", "order_month")
        .agg(F.sum("price_exact").alias("revenue"))
    )
    labels = labelled_products(products, translations).where(F.col("product_category_name_english").isNotNull())
    return (
        per_product.join(labels, "product_id")
        .groupBy("order_month", F.col("product_category_name_english").alias("product_category"))
        .agg(F.sum("revenue").cast("double").alias("total_revenue"))
    )


# product performance --------------------------------------------------------


def order_review_scores(reviews: DataFrame) -> DataFrame:
    """Mean parsed review score per order (NULL scores ignored, repeats counted)."""
    return (
        reviews.where(F.col("review_score").isNotNull())
        .groupBy("order_id")
        .agg(F.avg("review_score").alias("order_score"))
    )


def product_performance(
    orders: DataFrame, items: DataFrame, reviews: DataFrame, products: DataFrame, translations: DataFrame
) -> DataFrame:
    """Daily units and revenue per product, with category and lifetime score.

    One row per (``product_id``, ``order_date``); a NULL product and a NULL
    date are groups of their own.  ``order_date`` is the UTC date of the
    parsed purchase time of the staged order (not the filled fact time).
    ``average_review_score`` is, per product, the mean over all its line
    rows of the order's mean review score, lines without a score ignored;
    0 when there is none and for the NULL product.

    Plan: each order gets its date and mean score first (both keyed by
    order), lines are joined once, and daily rows carry a score sum and
    count; the lifetime score is a window over a product's days, which is
    bounded by the number of days however hot the product is.
    """
    scored_orders = orders.select(
        "order_id", utc_date(F.col("order_purchase_timestamp")).alias("order_date")
    ).join(order_review_scores(reviews), "order_id", "left")
    lines = items.select("order_id", "product_id", exact_price().alias("price_exact"))
    daily = (
        lines.join(scored_orders, "order_id")
        .groupBy("product_id", "order_date")
        .agg(
            F.count(F.lit(1)).alias("total_units_sold"),
            F.sum("price_exact").alias("revenue"),
            F.sum("order_score").alias("score_sum"),
            F.count("order_score").alias("score_count"),
        )
    )
    per_product = Window.partitionBy("product_id")
    lifetime = F.sum("score_sum").over(per_product) / F.sum("score_count").over(per_product)
    labels = labelled_products(products, translations, how="left").select(
        "product_id", F.col("product_category_name_english").alias("product_category")
    )
    return (
        daily.withColumn(
            "average_review_score",
            F.when(F.col("product_id").isNull(), F.lit(0.0)).otherwise(F.coalesce(stable(lifetime), F.lit(0.0))),
        )
        .join(labels, "product_id", "left")
        .select(
            "product_id",
            "order_date",
            "product_category",
            "total_units_sold",
            F.coalesce(F.col("revenue").cast("double"), F.lit(0.0)).alias("total_revenue"),
            "average_review_score",
        )
    )


# cohort retention -----------------------------------------------------------


def member_months(fact: DataFrame, member: str) -> DataFrame:
    """(member, active month) for every fact row with a known member."""
    return fact.where(F.col(member).isNotNull()).select(
        F.col(member).alias("member"), utc_month(F.col("order_purchase_timestamp")).alias("active_month")
    )


def retention_rows(counts: DataFrame) -> DataFrame:
    """Add month offsets, cohort sizes and the rate to (cohort, month, active)."""
    offset = months_between_starts(F.col("cohort_month"), F.col("active_month"))
    per_cohort = Window.partitionBy("cohort_month")
    with_offset = counts.withColumn("month_number", offset)
    sized = with_offset.withColumn(
        "total_customers",
        F.max(F.when(F.col("month_number") == 0, F.col("active_customers"))).over(per_cohort),
    )
    return sized.select(
        "cohort_month",
        "month_number",
        "total_customers",
        "active_customers",
        guarded_percentage(F.col("active_customers"), F.col("total_customers")).alias("retention_rate"),
    )


def cohort_retention(fact: DataFrame, member: str = "customer_id") -> DataFrame:
    """Share of each first-purchase monthly cohort active n months later.

    A member (by default the buyer record, ``customer_id``) belongs to the
    month of its earliest purchase and is active in every month in which it
    ordered.  One row per cohort and offset with at least one active member.

    Plan: one shuffle by member collects the set of active months (bounded
    by the number of months, and combined map-side for a hot member); the
    cohort is the smallest month in the set; exploding the set gives each
    (member, month) once, so a plain count is the distinct count.  Every
    member is active in its cohort month, so the cohort size is the count
    at offset 0.
    """
    return cohort_counts(member_months(fact, member))


def cohort_members(months: DataFrame) -> DataFrame:
    """Each member's cohort and active months, once per month, from (member, active month) rows."""
    per_member = months.groupBy("member").agg(F.collect_set("active_month").alias("months"))
    return per_member.select("member", F.array_min("months").alias("cohort_month"), F.explode("months").alias("active_month"))


def cohort_counts(months: DataFrame) -> DataFrame:
    counts = cohort_members(months).groupBy("cohort_month", "active_month").agg(F.count(F.lit(1)).alias("active_customers"))
    return retention_rows(counts)


def cohort_retention_by_person(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Cohort retention keyed on the person instead of the buyer record.

    The months of each buyer record are joined to its person, each month once
    however many orders it had; rows with no match or a NULL person id drop out.
    """
    people = customers.select("customer_id", "customer_unique_id").where(F.col("customer_unique_id").isNotNull())
    months = member_months(fact, "customer_id").distinct().join(people, F.col("member") == F.col("customer_id"))
    return cohort_counts(months.select(F.col("customer_unique_id").alias("member"), "active_month"))


# The same results as DuckDB statements over views named after the raw tables



def with_ctes(**ctes: str) -> str:
    """``WITH name AS (query), ...`` for a DuckDB statement."""
    return "WITH " + ",\n".join(f"{name} AS ({sql})" for name, sql in ctes.items()) + "\n"


CUSTOMER_REVENUE_SQL = with_ctes(fact=ORDER_FACT_SQL) + """
SELECT coalesce(c.customer_unique_id, '') AS customer_unique_id, c.customer_state,
  min(f.order_purchase_timestamp) AS first_order_date,
  max(f.order_purchase_timestamp) AS last_order_date,
  count(f.order_id) AS number_of_orders,
  CAST(sum(CAST(f.total_amount AS DECIMAL(38, 2))) AS DOUBLE) AS total_revenue
FROM fact f JOIN buyer_records c ON f.customer_id = c.customer_id
GROUP BY 1, 2
"""

CUSTOMER_REVENUE_BY_PERSON_SQL = with_ctes(fact=ORDER_FACT_SQL) + """
SELECT c.customer_unique_id,
  count(DISTINCT c.customer_state) AS states,
  min(f.order_purchase_timestamp) AS first_order_date,
  max(f.order_purchase_timestamp) AS last_order_date,
  count(f.order_id) AS number_of_orders,
  CAST(sum(CAST(f.total_amount AS DECIMAL(38, 2))) AS DOUBLE) AS total_revenue
FROM fact f JOIN buyer_records c ON f.customer_id = c.customer_id
WHERE c.customer_unique_id IS NOT NULL
GROUP BY 1
"""

MULTI_STATE_PEOPLE_SQL = with_ctes(revenue=CUSTOMER_REVENUE_SQL) + """
SELECT customer_unique_id, count(*) AS states, CAST(sum(number_of_orders) AS BIGINT) AS number_of_orders,
  CAST(sum(CAST(total_revenue AS DECIMAL(38, 2))) AS DOUBLE) AS total_revenue
FROM revenue
WHERE customer_unique_id <> '' AND customer_state IS NOT NULL
GROUP BY 1 HAVING count(*) >= 2
"""


def monthly_category_revenue_sql(fact_sql: str) -> str:
    return with_ctes(fact=fact_sql, items=STAGE_ORDER_ITEMS_SQL) + """
SELECT CAST(date_trunc('month', f.order_purchase_timestamp) AS DATE) AS order_month,
  t.product_category_name_english AS product_category,
  CAST(sum(TRY_CAST(i.price AS DECIMAL(38, 6))) AS DOUBLE) AS total_revenue
FROM fact f
JOIN items i ON f.order_id = i.order_id
JOIN catalog_products p ON i.product_id = p.product_id
JOIN category_names t ON p.product_category_name = t.product_category_name
WHERE f.order_purchase_timestamp IS NOT NULL AND t.product_category_name_english IS NOT NULL
GROUP BY 1, 2
"""


MONTHLY_CATEGORY_REVENUE_SQL = monthly_category_revenue_sql(ORDER_FACT_SQL)
MONTHLY_CATEGORY_REVENUE_WITHOUT_FILL_SQL = monthly_category_revenue_sql(ORDER_FACT_WITHOUT_FILL_SQL)

PRODUCT_PERFORMANCE_SQL = with_ctes(
    o=STAGE_ORDERS_SQL,
    i=STAGE_ORDER_ITEMS_SQL,
    r=STAGE_REVIEWS_SQL,
    scores="SELECT order_id, avg(review_score) AS s FROM r WHERE review_score IS NOT NULL GROUP BY order_id",
    lines="""SELECT i.product_id, CAST(o.order_purchase_timestamp AS DATE) AS order_date,
      TRY_CAST(i.price AS DECIMAL(38, 6)) AS p, sc.s
      FROM i JOIN o ON i.order_id = o.order_id LEFT JOIN scores sc ON i.order_id = sc.order_id""",
    daily="SELECT product_id, order_date, count(*) AS units, sum(p) AS rev FROM lines GROUP BY ALL",
    prod="SELECT product_id, avg(s) AS score FROM lines GROUP BY product_id",
    product_labels="""SELECT p.product_id, t.product_category_name_english AS cat
      FROM catalog_products p LEFT JOIN category_names t ON p.product_category_name = t.product_category_name""",
) + """
SELECT d.product_id, d.order_date, l.cat AS product_category, d.units AS total_units_sold,
  coalesce(CAST(d.rev AS DOUBLE), 0.0) AS total_revenue,
  CASE WHEN d.product_id IS NULL THEN 0.0 ELSE coalesce(round(pr.score, 10), 0.0) END AS average_review_score
FROM daily d
LEFT JOIN prod pr ON d.product_id = pr.product_id
LEFT JOIN product_labels l ON d.product_id = l.product_id
"""


def cohort_retention_sql(members_sql: str) -> str:
    """Cohort retention as a DuckDB statement over a query of (m, purchase time) rows."""
    return with_ctes(
        members=members_sql,
        am="""SELECT DISTINCT m, CAST(date_trunc('month', ts) AS DATE) AS mon FROM members WHERE m IS NOT NULL""",
        coh="SELECT m, min(mon) AS cohort FROM am GROUP BY m",
        act="""SELECT coh.cohort, (year(am.mon) - year(coh.cohort)) * 12 + month(am.mon) - month(coh.cohort) AS n,
          count(DISTINCT am.m) AS active FROM am JOIN coh ON am.m = coh.m GROUP BY 1, 2""",
        size="SELECT cohort, count(DISTINCT m) AS total FROM coh GROUP BY cohort",
    ) + """
SELECT a.cohort AS cohort_month, CAST(a.n AS BIGINT) AS month_number, s.total AS total_customers,
  a.active AS active_customers,
  CASE WHEN s.total > 0 THEN round_even(CAST(a.active AS DOUBLE) * 100.0 / CAST(s.total AS DOUBLE), 2) END
    AS retention_rate
FROM act a JOIN size s ON a.cohort = s.cohort
"""


COHORT_RETENTION_SQL = cohort_retention_sql(
    with_ctes(fact=ORDER_FACT_SQL) + "SELECT customer_id AS m, order_purchase_timestamp AS ts FROM fact"
)
COHORT_RETENTION_BY_PERSON_SQL = cohort_retention_sql(
    with_ctes(fact=ORDER_FACT_SQL)
    + """SELECT c.customer_unique_id AS m, f.order_purchase_timestamp AS ts
    FROM fact f JOIN buyer_records c ON f.customer_id = c.customer_id"""
)
