"""Jobs that publish views or store tables, over a folder of raw tables.

A storing job writes into a fresh folder under the session's shared folder
(``spark.checkpoint.dir``) and returns the stored table read back by path,
so the result is what a later run or another program would find.  A staging
job publishes its SQL view ``intermediate.<name>`` and returns it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bazaar.operators.order_fact import ORDER_FACT_SQL, order_fact
from bazaar.operators.reporting import with_ctes
from bazaar.operators.staging import PROJECTIONS, STAGE_ORDERS_SQL, publish_view
from bazaar.plans import reporting as reports
from bazaar.plans.reporting import SourceTables
from bazaar.plans.storage import FACT_ORDER_KEYS, backfill_by_month, build_order_fact
from bazaar.plans.update import store_report
from bazaar.plans.warehouse import Warehouse
from bazaar.session import new_work_dir
from bazaar.sources.sinks import sorted_write
from bazaar.sources.tables import ExportFolder
from bazaar.sources.versions import read_table


def _published(spark: SparkSession, source_dir: str, view: str) -> DataFrame:
    raw_table, _ = PROJECTIONS[view]
    return spark.table(publish_view(spark, view, ExportFolder(spark, source_dir).path(raw_table)))


def stage_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the staged buyer records as a view and read it."""
    return _published(spark, source_dir, "stage_customers")


def stage_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the staged orders as a view and read it."""
    return _published(spark, source_dir, "stage_orders")


def stage_order_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the staged order lines as a view and read it."""
    return _published(spark, source_dir, "stage_order_items")


def stage_payments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the staged payments as a view and read it."""
    return _published(spark, source_dir, "stage_payments")


def stage_reviews(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the staged reviews as a view and read it."""
    return _published(spark, source_dir, "stage_reviews")


def stage_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the staged catalogue as a view and read it."""
    return _published(spark, source_dir, "stage_products")


def stage_translations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the staged category lookup as a view and read it."""
    return _published(spark, source_dir, "stage_translations")


def _replaced(spark: SparkSession, name: str, rows: DataFrame) -> DataFrame:
    """Replace the reporting table ``name`` in full and read it back."""
    wh = Warehouse(spark, new_work_dir(spark, "reporting"))
    store_report(wh, name, rows)
    return wh.read(name, "reporting")


def customer_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store lifetime orders and spend per person and state."""
    return _replaced(spark, "customer_revenue", reports.customer_revenue(spark, source_dir))


def monthly_category_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store item revenue per purchase month and English category label."""
    return _replaced(spark, "monthly_category_revenue", reports.monthly_category_revenue(spark, source_dir))


def product_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store daily units and revenue per product with a lifetime review score."""
    return _replaced(spark, "product_performance", reports.product_performance(spark, source_dir))


def cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store monthly first-purchase cohorts of buyer records and their retention."""
    return _replaced(spark, "cohort_retention", reports.cohort_retention(spark, source_dir))


def order_fact_first_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build and store the order fact from scratch; return the stored table."""
    inputs = SourceTables(spark, source_dir)
    path = f"{new_work_dir(spark, 'order-fact')}/reporting/order_fact"
    build_order_fact(spark, path, inputs.orders(), inputs.payments())
    return read_table(spark, path)


def order_fact_sorted_write(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the order fact range-split and sorted by (order id, purchase time), NULLs first."""
    inputs = SourceTables(spark, source_dir)
    path = f"{new_work_dir(spark, 'sorted-fact')}/order_fact"
    sorted_write(spark, order_fact(inputs.orders(), inputs.payments()), path, FACT_ORDER_KEYS)
    return read_table(spark, path)


def order_fact_batch_replay(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild the order fact from an empty start, one incremental run per month."""
    inputs = SourceTables(spark, source_dir)
    work = new_work_dir(spark, "fact-replay")
    path = f"{work}/reporting/order_fact"
    backfill_by_month(spark, path, inputs.orders(), inputs.payments(), f"{work}/batches")
    return read_table(spark, path)


# The same results as DuckDB statements (tests compare the two)

# The replay stores exactly the fact rows of orders with a parseable purchase time.
ORDER_FACT_BATCH_REPLAY_SQL = with_ctes(fact=ORDER_FACT_SQL, staged=STAGE_ORDERS_SQL) + """
SELECT f.* FROM fact f
WHERE f.order_id IN (SELECT order_id FROM staged WHERE order_purchase_timestamp IS NOT NULL)
"""
