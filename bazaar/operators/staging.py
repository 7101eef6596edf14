"""Staging: typed projections of the raw tables.

Each function takes a raw all-text table and returns its typed form with
one row per raw row: nothing is filtered and nothing is de-duplicated.
Text columns pass through byte for byte; typed columns follow the rules of
``bazaar.functions.parsing`` and ``bazaar.functions.money``.  Each projection
is stated once, in ``PROJECTIONS``; the functions and the published SQL views
both use it.

The ``*_SQL`` constants state the same projections for DuckDB over views
named after the raw tables; tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bazaar.functions.money import money_text, strict_money_sql, strict_money_text, to_money_sql
from bazaar.functions.parsing import (
    double_text,
    integer_text,
    parse_double_sql,
    parse_integer_sql,
    parse_timestamp_sql,
    timestamp_text,
)
from bazaar.sources.registry import RAW_COLUMNS
from bazaar.sources.versions import sql_source

ORDER_TIME_COLUMNS = (
    "order_purchase_timestamp",
    "order_approved_at",
    "order_delivered_carrier_date",
    "order_delivered_customer_date",
    "order_estimated_delivery_date",
)
PRODUCT_INTEGER_COLUMNS = (
    ("product_name_lenght", "product_name_length"),
    ("product_description_lenght", "product_description_length"),
    ("product_photos_qty", "product_photos_qty"),
)
PRODUCT_MEASURE_COLUMNS = ("product_weight_g", "product_length_cm", "product_height_cm", "product_width_cm")


def _times(columns: tuple[str, ...]) -> list[str]:
    return [f"{timestamp_text(c)} AS {c}" for c in columns]


def payment_columns(money_mode: str = "round") -> list[str]:
    value = strict_money_text("payment_value", mode=money_mode, what="payment_value")
    return ["order_id", "payment_sequential", "payment_type", f"{value} AS payment_value_dollars"]


#: Staged view -> its raw table and its columns as Spark SQL text.
PROJECTIONS: dict[str, tuple[str, list[str]]] = {
    "stage_customers": (
        "buyer_records",
        ["customer_id", "customer_unique_id", "customer_zip_code_prefix", "customer_city", "customer_state"],
    ),
    "stage_orders": ("order_headers", ["order_id", "customer_id", "order_status", *_times(ORDER_TIME_COLUMNS)]),
    "stage_order_items": (
        "order_lines",
        [
            "order_id",
            "order_item_id",
            "product_id",
            "seller_id",
            *_times(("shipping_limit_date",)),
            f"{double_text('price')} AS price",
            f"{double_text('freight_value')} AS freight_value",
            f"{money_text(double_text('price'))} AS price_dollars",
        ],
    ),
    "stage_payments": ("order_payments", payment_columns()),
    "stage_reviews": (
        "order_reviews",
        [
            "review_id",
            "order_id",
            f"{integer_text('review_score')} AS review_score",
            "review_comment_title",
            "review_comment_message",
            *_times(("review_creation_date", "review_answer_timestamp")),
        ],
    ),
    "stage_products": (
        "catalog_products",
        [
            "product_id",
            "product_category_name",
            *[f"{integer_text(src)} AS {dst}" for src, dst in PRODUCT_INTEGER_COLUMNS],
            *[f"{double_text(c)} AS {c}" for c in PRODUCT_MEASURE_COLUMNS],
        ],
    ),
    "stage_translations": ("category_names", ["product_category_name", "product_category_name_english"]),
}


def stage(view: str, raw: DataFrame) -> DataFrame:
    """The staged form of a raw table, by the name of its view."""
    return raw.selectExpr(*PROJECTIONS[view][1])


def stage_customers(raw: DataFrame) -> DataFrame:
    """Buyer records: the five columns unchanged."""
    return stage("stage_customers", raw)


def stage_orders(raw: DataFrame) -> DataFrame:
    """Orders with the five lifecycle times parsed into UTC timestamps."""
    return stage("stage_orders", raw)


def stage_order_items(raw: DataFrame) -> DataFrame:
    """Order lines with the deadline, price and freight typed.

    ``price_dollars`` is the price as two-place money (rounded half away
    from zero), NULL when the price is NULL.
    """
    return stage("stage_order_items", raw)


def stage_payments(raw: DataFrame, money_mode: str = "round") -> DataFrame:
    """Payments with the value as two-place money; instalments dropped.

    A value that is not a number, or does not fit ``decimal(16,2)``, fails
    the job.  ``money_mode="truncate"`` cuts instead of rounding.
    """
    return raw.selectExpr(*payment_columns(money_mode))


def stage_reviews(raw: DataFrame) -> DataFrame:
    """Reviews with the score as an integer (no range check) and two times parsed."""
    return stage("stage_reviews", raw)


def stage_products(raw: DataFrame) -> DataFrame:
    """Catalogue with three integers and four measures typed.

    The export's ``*_lenght`` columns are renamed to ``*_length``.
    """
    return stage("stage_products", raw)


def stage_translations(raw: DataFrame) -> DataFrame:
    """Category code to English label, unchanged."""
    return stage("stage_translations", raw)


def publish_view(spark: SparkSession, view: str, raw_path: str, layer: str = "intermediate") -> str:
    """Publish a staged view in the catalog, over the current version of the raw table at ``raw_path``.

    Any SQL client of the catalog can read ``<layer>.<view>``.  After a later load
    of the raw table the view must be published again, as ``Warehouse`` does.
    Returns the view's full name.
    """
    raw_table, columns = PROJECTIONS[view]
    source = sql_source(spark, raw_path)
    texts = ", ".join(f"CAST({c} AS STRING) AS {c}" for c in RAW_COLUMNS[raw_table])
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {layer}")
    spark.sql(
        f"CREATE OR REPLACE VIEW {layer}.{view} AS "
        f"SELECT {', '.join(columns)} FROM (SELECT {texts} FROM {source})"
    )
    return f"{layer}.{view}"


# The same results as DuckDB statements over views named after the raw tables

STAGE_CUSTOMERS_SQL = """
SELECT customer_id, customer_unique_id, customer_zip_code_prefix, customer_city, customer_state
FROM buyer_records
"""

STAGE_ORDERS_SQL = (
    "SELECT order_id, customer_id, order_status, "
    + ", ".join(f"{parse_timestamp_sql(c)} AS {c}" for c in ORDER_TIME_COLUMNS)
    + " FROM order_headers"
)

STAGE_ORDER_ITEMS_SQL = (
    "SELECT order_id, order_item_id, product_id, seller_id, "
    f"{parse_timestamp_sql('shipping_limit_date')} AS shipping_limit_date, "
    f"{parse_double_sql('price')} AS price, "
    f"{parse_double_sql('freight_value')} AS freight_value, "
    f"{to_money_sql(parse_double_sql('price'))} AS price_dollars "
    "FROM order_lines"
)

STAGE_PAYMENTS_SQL = (
    "SELECT order_id, payment_sequential, payment_type, "
    f"{strict_money_sql('payment_value')} AS payment_value_dollars "
    "FROM order_payments"
)

STAGE_REVIEWS_SQL = (
    "SELECT review_id, order_id, "
    f"{parse_integer_sql('review_score')} AS review_score, "
    "review_comment_title, review_comment_message, "
    f"{parse_timestamp_sql('review_creation_date')} AS review_creation_date, "
    f"{parse_timestamp_sql('review_answer_timestamp')} AS review_answer_timestamp "
    "FROM order_reviews"
)

STAGE_PRODUCTS_SQL = (
    "SELECT product_id, product_category_name, "
    + ", ".join(f"{parse_integer_sql(src)} AS {dst}" for src, dst in PRODUCT_INTEGER_COLUMNS)
    + ", "
    + ", ".join(f"{parse_double_sql(c)} AS {c}" for c in PRODUCT_MEASURE_COLUMNS)
    + " FROM catalog_products"
)

STAGE_TRANSLATIONS_SQL = """
SELECT product_category_name, product_category_name_english FROM category_names
"""
