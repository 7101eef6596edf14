"""Registry of the raw export tables and their all-text column lists.

Every raw column is a nullable string exactly as the CSV export delivers it;
typing happens in staging.  The column order below is the order of the
export files and of the stored raw tables.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

# Raw export tables and their columns, in export order.  The two "lenght"
# spellings are the export's own column names and are kept as delivered.
RAW_COLUMNS: dict[str, tuple[str, ...]] = {
    "order_headers": (
        "order_id",
        "customer_id",
        "order_status",
        "order_purchase_timestamp",
        "order_approved_at",
        "order_delivered_carrier_date",
        "order_delivered_customer_date",
        "order_estimated_delivery_date",
    ),
    "order_lines": (
        "order_id",
        "order_item_id",
        "product_id",
        "seller_id",
        "shipping_limit_date",
        "price",
        "freight_value",
    ),
    "order_payments": (
        "order_id",
        "payment_sequential",
        "payment_type",
        "payment_installments",
        "payment_value",
    ),
    "order_reviews": (
        "review_id",
        "order_id",
        "review_score",
        "review_comment_title",
        "review_comment_message",
        "review_creation_date",
        "review_answer_timestamp",
    ),
    "buyer_records": (
        "customer_id",
        "customer_unique_id",
        "customer_zip_code_prefix",
        "customer_city",
        "customer_state",
    ),
    "catalog_products": (
        "product_id",
        "product_category_name",
        "product_name_lenght",
        "product_description_lenght",
        "product_photos_qty",
        "product_weight_g",
        "product_length_cm",
        "product_height_cm",
        "product_width_cm",
    ),
    "category_names": (
        "product_category_name",
        "product_category_name_english",
    ),
    "merchants": (
        "seller_id",
        "seller_zip_code_prefix",
        "seller_city",
        "seller_state",
    ),
    "zip_points": (
        "geolocation_zip_code_prefix",
        "geolocation_lat",
        "geolocation_lng",
        "geolocation_city",
        "geolocation_state",
    ),
}

RAW_TABLES: tuple[str, ...] = tuple(RAW_COLUMNS)


def string_schema(columns: tuple[str, ...] | list[str]) -> T.StructType:
    """All-nullable-string schema for a list of column names."""
    return T.StructType([T.StructField(c, T.StringType(), True) for c in columns])


@dataclass(frozen=True)
class Registry:
    """Which file stem feeds which raw table, and that table's columns.

    ``stems`` maps a file stem (the file name without ``.csv``) to a table
    name; by default every table is fed by a file named after it.
    ``multi_line`` names the tables whose values may hold line breaks.
    Their files are split between records, all others between lines.
    """

    columns: dict[str, tuple[str, ...]] = field(default_factory=lambda: dict(RAW_COLUMNS))
    stems: dict[str, str] = field(default_factory=dict)
    multi_line: frozenset[str] = frozenset({"order_reviews"})

    def table_for_stem(self, stem: str) -> str | None:
        if stem in self.stems:
            return self.stems[stem]
        return stem if stem in self.columns else None

    def schema(self, table: str) -> T.StructType:
        return string_schema(self.columns[table])


DEFAULT_REGISTRY = Registry()
