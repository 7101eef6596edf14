"""Who buys how: scores of people, and what they buy next."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bazaar.operators.ranks import group_medians, score_limits
from bazaar.operators.reporting import CUSTOMER_REVENUE_BY_PERSON_SQL, labelled_products, with_ctes
from bazaar.operators.staging import STAGE_ORDERS_SQL
from bazaar.session import ensure_checkpoint_dir

SCORES = 5


def _score(measure: Column, limits: list) -> Column:
    """1 plus the number of limits that the measure reaches."""
    reached = [F.when(measure >= F.lit(limit), 1).otherwise(0) for limit in limits if limit is not None]
    return sum(reached, F.lit(1)).cast("long")


def customer_segments(people: DataFrame) -> DataFrame:
    """Scores from 1 (worst) to 5 (best) for how recently, how often and for how much each person bought.

    ``people`` has one row per person with ``last_order_date``, ``number_of_orders``
    and ``total_revenue``.  A score is 1 plus the whole part of 5 times the share of
    people who are strictly worse, so equal people score the same.  As only the
    values at which a score begins are looked for, people are never ranked one by
    one: twelve numbers turn each row into its scores.
    """
    ensure_checkpoint_dir(people.sparkSession)
    seconds = F.unix_seconds("last_order_date")
    cents = F.round(F.col("total_revenue") * 100).cast("long")
    people = people.select("customer_unique_id", "number_of_orders", "total_revenue", seconds.alias("seconds"), cents.alias("cents")).checkpoint()
    latest = people.agg(F.max("seconds")).first()[0] or 0
    days = F.floor((F.lit(latest) - F.col("seconds")) / 86400).cast("long")
    people = people.withColumn("days", days).withColumn("recent", -F.col("days"))
    limits = {name: score_limits(people, name, SCORES) for name in ("recent", "number_of_orders", "cents")}
    return people.select(
        "customer_unique_id",
        F.col("days").alias("days_since_last_order"),
        "number_of_orders",
        "total_revenue",
        _score(F.col("recent"), limits["recent"]).alias("recency_score"),
        _score(F.col("number_of_orders"), limits["number_of_orders"]).alias("frequency_score"),
        _score(F.col("cents"), limits["cents"]).alias("money_score"),
    )


def next_category_bought(orders: DataFrame, items: DataFrame, customers: DataFrame, products: DataFrame, translations: DataFrame) -> DataFrame:
    """What people buy next after buying from a category, and how long they wait.

    All orders of a person with one purchase time are one purchase; its categories
    are the English labels of its lines.  A step leads from a purchase to the same
    person's next one and counts once per pair of their categories.  A purchase has
    at most as many categories as there are labels, so it stays one small row.
    """
    ensure_checkpoint_dir(orders.sparkSession)
    labels = labelled_products(products, translations).where(F.col("product_category_name_english").isNotNull())
    sold = items.select("order_id", "product_id").distinct().join(labels, "product_id")
    of_orders = sold.select("order_id", F.col("product_category_name_english").alias("category")).distinct()
    people = customers.where(F.col("customer_unique_id").isNotNull()).select("customer_id", F.col("customer_unique_id").alias("person"))
    dated = orders.where(F.col("order_purchase_timestamp").isNotNull()).select("order_id", "customer_id", F.unix_seconds("order_purchase_timestamp").alias("at"))
    purchases = (
        dated.join(people, "customer_id").join(of_orders, "order_id").groupBy("person", "at").agg(F.collect_set("category").alias("categories"))
    )
    following = F.lead(F.struct("at", "categories")).over(Window.partitionBy("person").orderBy("at"))
    steps = purchases.withColumn("next", following).where(F.col("next").isNotNull())
    days = (F.col("next.at") - F.col("at")) / 86400.0
    steps = steps.select("person", "categories", F.col("next.categories").alias("next_categories"), days.alias("median_days")).checkpoint()
    pairs = steps.select("person", F.explode("categories").alias("category"), "next_categories", "median_days").select(
        "person", "category", F.explode("next_categories").alias("next_category"), "median_days"
    )
    starts = steps.select(F.explode("categories").alias("category")).groupBy("category").agg(F.count(F.lit(1)).alias("starts"))
    per_person = pairs.groupBy("category", "next_category", "person").agg(F.count(F.lit(1)).alias("steps"))
    counts = per_person.groupBy("category", "next_category").agg(F.sum("steps").alias("steps"), F.count(F.lit(1)).alias("people"))
    waits = group_medians(pairs, ["category", "next_category"], "median_days")
    return counts.join(starts, "category").join(waits, ["category", "next_category"]).select(
        "category", "next_category", "steps", "people", (F.col("steps") / F.col("starts")).alias("share"), "median_days"
    )


# The same results as DuckDB statements (tests compare the two)

CUSTOMER_SEGMENTS_SQL = with_ctes(people=CUSTOMER_REVENUE_BY_PERSON_SQL) + """
, aged AS (SELECT *, CAST(floor((epoch((SELECT max(last_order_date) FROM people)) - epoch(last_order_date)) / 86400) AS BIGINT) AS days,
  CAST(round(total_revenue * 100) AS BIGINT) AS cents, (SELECT count(*) FROM people) AS n FROM people)
SELECT customer_unique_id, days AS days_since_last_order, number_of_orders, total_revenue,
  CAST(1 + 5 * (rank() OVER (ORDER BY days DESC) - 1) // n AS BIGINT) AS recency_score,
  CAST(1 + 5 * (rank() OVER (ORDER BY number_of_orders) - 1) // n AS BIGINT) AS frequency_score,
  CAST(1 + 5 * (rank() OVER (ORDER BY cents) - 1) // n AS BIGINT) AS money_score
FROM aged
"""

NEXT_CATEGORY_BOUGHT_SQL = with_ctes(staged=STAGE_ORDERS_SQL) + """
, bought AS (SELECT DISTINCT b.customer_unique_id AS person, epoch(o.order_purchase_timestamp) AS sold_at, t.product_category_name_english AS category
  FROM staged o JOIN buyer_records b ON b.customer_id = o.customer_id JOIN order_lines l ON l.order_id = o.order_id
  JOIN catalog_products p ON p.product_id = l.product_id JOIN category_names t ON t.product_category_name = p.product_category_name
  WHERE b.customer_unique_id IS NOT NULL AND o.order_purchase_timestamp IS NOT NULL AND t.product_category_name_english IS NOT NULL)
, steps AS (SELECT person, sold_at, lead(sold_at) OVER (PARTITION BY person ORDER BY sold_at) AS next_at FROM (SELECT DISTINCT person, sold_at FROM bought))
, pairs AS (SELECT a.category, b.category AS next_category, s.person, (s.next_at - s.sold_at) / 86400.0 AS days
  FROM steps s JOIN bought a ON a.person = s.person AND a.sold_at = s.sold_at JOIN bought b ON b.person = s.person AND b.sold_at = s.next_at)
, starts AS (SELECT a.category, count(*) AS n FROM steps s JOIN bought a ON a.person = s.person AND a.sold_at = s.sold_at WHERE s.next_at IS NOT NULL GROUP BY 1)
, placed AS (SELECT *, row_number() OVER (PARTITION BY category, next_category ORDER BY days) AS place,
  count(*) OVER (PARTITION BY category, next_category) AS n FROM pairs)
SELECT p.category, p.next_category, count(*) AS steps, count(DISTINCT p.person) AS people, count(*) / any_value(s.n) AS share,
  avg(CASE WHEN p.place IN ((p.n + 1) // 2, p.n // 2 + 1) THEN p.days END) AS median_days
FROM placed p JOIN starts s ON s.category = p.category GROUP BY 1, 2
"""
