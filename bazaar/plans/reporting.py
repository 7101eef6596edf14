"""Read-only jobs over a folder of raw tables.

Every function here takes a Spark session and the folder that holds the
raw tables as ``<table>.parquet`` and returns a lazy DataFrame; nothing is
collected to the driver.  These are the queries a data team runs against
the current exports: the staged tables, the order fact, the reporting
tables, the dashboard analytics and the data-quality reports.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from bazaar.operators import (
    approx,
    audits,
    backlog,
    baskets,
    checks,
    customers,
    delivery_risk,
    forecast,
    insights,
    operations,
    order_fact,
    places,
    reporting,
    reviews,
    staging,
)
from bazaar.sources.tables import ExportFolder


#: Orders purchased from then on get a late-delivery risk, learned from those before.
RISK_CUT_OFF = dt.datetime(2024, 10, 1, tzinfo=dt.timezone.utc)


class SourceTables:
    """Raw and staged tables of one source folder, built on demand."""

    def __init__(self, spark: SparkSession, source_dir: str) -> None:
        self.raw = ExportFolder(spark, source_dir)

    def orders(self) -> DataFrame:
        return staging.stage_orders(self.raw("order_headers"))

    def items(self) -> DataFrame:
        return staging.stage_order_items(self.raw("order_lines"))

    def payments(self, money_mode: str = "round") -> DataFrame:
        return staging.stage_payments(self.raw("order_payments"), money_mode)

    def reviews(self) -> DataFrame:
        return staging.stage_reviews(self.raw("order_reviews"))

    def customers(self) -> DataFrame:
        return staging.stage_customers(self.raw("buyer_records"))

    def products(self) -> DataFrame:
        return staging.stage_products(self.raw("catalog_products"))

    def translations(self) -> DataFrame:
        return staging.stage_translations(self.raw("category_names"))

    def fact(self, fill_times: bool = True, money_mode: str = "round") -> DataFrame:
        return order_fact.order_fact(self.orders(), self.payments(money_mode), fill_times)

    def purchases(self, fill_times: bool = True) -> DataFrame:
        return order_fact.purchase_times(self.orders(), fill_times)

    def performance(self) -> DataFrame:
        return reporting.product_performance(
            self.orders(), self.items(), self.reviews(), self.products(), self.translations()
        )

    def revenue(self) -> DataFrame:
        return reporting.customer_revenue(self.fact(), self.customers())


# staging --------------------------------------------------------------------


def stage_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged buyer records."""
    return SourceTables(spark, source_dir).customers()


def stage_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged orders with the five lifecycle times parsed."""
    return SourceTables(spark, source_dir).orders()


def stage_order_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged order lines with deadline, price, freight and money price."""
    return SourceTables(spark, source_dir).items()


def stage_payments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged payments with the value as two-place money."""
    return SourceTables(spark, source_dir).payments()


def stage_reviews(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged reviews with an integer score and two parsed times."""
    return SourceTables(spark, source_dir).reviews()


def stage_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged catalogue with typed measures and renamed length columns."""
    return SourceTables(spark, source_dir).products()


def stage_translations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged category lookup."""
    return SourceTables(spark, source_dir).translations()


# order fact variants ----------------------------------------------------------


def order_fact_truncated_money(spark: SparkSession, source_dir: str) -> DataFrame:
    """The order fact with payment values cut, not rounded, to the cent."""
    return SourceTables(spark, source_dir).fact(money_mode="truncate")


def order_fact_without_fill(spark: SparkSession, source_dir: str) -> DataFrame:
    """The order fact with unknown times left NULL instead of 1970-01-01."""
    return SourceTables(spark, source_dir).fact(fill_times=False)


# reporting tables -------------------------------------------------------------


def customer_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lifetime orders and spend per person and state."""
    return SourceTables(spark, source_dir).revenue()


def customer_revenue_by_person(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lifetime orders and spend per person across states and records."""
    inputs = SourceTables(spark, source_dir)
    return reporting.customer_revenue_by_person(inputs.fact(), inputs.customers())


def multi_state_people(spark: SparkSession, source_dir: str) -> DataFrame:
    """People whose revenue is split over several states."""
    return reporting.multi_state_people(SourceTables(spark, source_dir).revenue())


def monthly_category_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Item revenue per purchase month and English category label."""
    inputs = SourceTables(spark, source_dir)
    return reporting.monthly_category_revenue(
        inputs.purchases(), inputs.items(), inputs.products(), inputs.translations()
    )


def monthly_category_revenue_without_fill(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly category revenue leaving out orders with an unknown purchase time."""
    inputs = SourceTables(spark, source_dir)
    return reporting.monthly_category_revenue(
        inputs.purchases(fill_times=False), inputs.items(), inputs.products(), inputs.translations()
    )


def product_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily units and revenue per product with a lifetime review score."""
    return SourceTables(spark, source_dir).performance()


def cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly first-purchase cohorts of buyer records and their retention."""
    return reporting.cohort_retention(SourceTables(spark, source_dir).fact())


def cohort_retention_by_person(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly first-purchase cohorts of people and their retention."""
    inputs = SourceTables(spark, source_dir)
    return reporting.cohort_retention_by_person(inputs.fact(), inputs.customers())


# dashboard analytics ------------------------------------------------------------


def performance_detail(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product performance with the date as a midnight timestamp."""
    return insights.performance_detail(SourceTables(spark, source_dir).performance())


def top_categories(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five English categories with the most units sold."""
    return insights.top_categories(SourceTables(spark, source_dir).performance())


def top_category_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly units of the five top categories."""
    return insights.top_category_trend(SourceTables(spark, source_dir).performance())


def top_category_trend_wide(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly units of the five top categories, one column per rank."""
    return insights.top_category_trend_wide(SourceTables(spark, source_dir).performance())


def product_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per product: units, lifetime score and revenue over all days."""
    return insights.product_totals(SourceTables(spark, source_dir).performance())


def review_vs_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products with both a review score and units sold."""
    return insights.review_vs_sales(insights.product_totals(SourceTables(spark, source_dir).performance()))


def review_sales_correlation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pearson correlation of review score with units sold across products."""
    totals = insights.product_totals(SourceTables(spark, source_dir).performance())
    return insights.review_sales_correlation(insights.review_vs_sales(totals))


def category_monthly_units(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly units and revenue for every English category."""
    return insights.category_monthly_units(SourceTables(spark, source_dir).performance())


def sort_marts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly category revenue in reporting order with a position column."""
    return insights.monthly_category_revenue_in_order(monthly_category_revenue(spark, source_dir))


def top_k(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten best-selling products by units."""
    totals = insights.product_totals(SourceTables(spark, source_dir).performance())
    return insights.top_k(totals, "total_units_sold", "product_id", k=10)


# data quality -----------------------------------------------------------------------


def check_non_negative(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged payment rows whose money value is below zero."""
    return checks.check_non_negative(SourceTables(spark, source_dir).payments(), "payment_value_dollars")


def check_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Failure counts of the non-negative checks on the money columns."""
    inputs = SourceTables(spark, source_dir)
    return checks.check_report(checks.money_checks(inputs.items(), inputs.payments(), inputs.fact()))


def money_mode_differences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Payments whose rounded and truncated money values differ."""
    return audits.money_mode_differences(ExportFolder(spark, source_dir)("order_payments"))


def unparseable_values_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per typed raw column: present values and those staging could not read."""
    return audits.unparseable_values_report(ExportFolder(spark, source_dir))


def duplicate_rows_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per raw table: rows, distinct rows and exact repeats."""
    return audits.duplicate_rows_report(ExportFolder(spark, source_dir))


def orphan_keys_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per relationship: child rows, NULL keys and keys matching no parent."""
    return audits.orphan_keys_report(ExportFolder(spark, source_dir))


def untranslated_categories(spark: SparkSession, source_dir: str) -> DataFrame:
    """Catalogue category codes without an English label, with their weight."""
    raw = ExportFolder(spark, source_dir)
    return audits.untranslated_categories(raw("catalog_products"), raw("category_names"), raw("order_lines"))


def revenue_reconciliation_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Money paid against item prices and freight per purchase month."""
    inputs = SourceTables(spark, source_dir)
    return audits.revenue_reconciliation_monthly(inputs.fact(), inputs.items())


# sellers and fulfilment -------------------------------------------------------------


def seller_monthly_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Units, item revenue and freight per seller and purchase month."""
    inputs = SourceTables(spark, source_dir)
    return operations.seller_monthly_revenue(inputs.purchases(), inputs.items(), inputs.raw("merchants"))


def delivery_delay_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delivered and late orders and mean delivery days per purchase month."""
    return operations.delivery_delay_monthly(SourceTables(spark, source_dir).orders())


def freight_by_distance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order lines, price and freight per 100 km band of buyer-to-seller distance."""
    inputs = SourceTables(spark, source_dir)
    return operations.freight_by_distance(
        inputs.orders(), inputs.items(), inputs.customers(), inputs.raw("merchants"), inputs.raw("zip_points")
    )


def freight_between_states(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order lines, price and freight per pair of buyer state and seller state."""
    inputs = SourceTables(spark, source_dir)
    return operations.freight_between_states(inputs.orders(), inputs.items(), inputs.customers(), inputs.raw("merchants"))


def payment_mix_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Payments, orders, value and mean instalments per purchase month and payment type."""
    inputs = SourceTables(spark, source_dir)
    return operations.payment_mix_monthly(inputs.purchases(), inputs.raw("order_payments"))


def seller_delivery_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders, deliveries, late deliveries and mean delivery days per seller."""
    inputs = SourceTables(spark, source_dir)
    return operations.seller_delivery_performance(inputs.orders(), inputs.items(), inputs.raw("merchants"))


def review_response_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reviews, mean score and mean hours to answer per month of review creation."""
    return operations.review_response_monthly(SourceTables(spark, source_dir).reviews())


# estimates ------------------------------------------------------------------------------


def cohort_retention_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cohort retention with HyperLogLog distinct counts."""
    return approx.cohort_retention_approx(SourceTables(spark, source_dir).fact())


def monthly_active_buyers_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct buyers and exact orders per purchase month."""
    return approx.monthly_active_buyers_approx(SourceTables(spark, source_dir).fact())


def top_products_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    """Best-selling products by line rows from bounded per-task summaries."""
    return approx.top_products_approx(ExportFolder(spark, source_dir)("order_lines"))


# customers, baskets and outlook -------------------------------------------------


def customer_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Scores of every person by how recently, how often and for how much they bought."""
    inputs = SourceTables(spark, source_dir)
    return customers.customer_segments(reporting.customer_revenue_by_person(inputs.fact(), inputs.customers()))


def next_category_bought(spark: SparkSession, source_dir: str) -> DataFrame:
    """What people buy next after buying from a category, and after how many days."""
    inputs = SourceTables(spark, source_dir)
    return customers.next_category_bought(
        inputs.orders(), inputs.items(), inputs.customers(), inputs.products(), inputs.translations()
    )


def products_bought_together(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pairs of products bought in one order, and how much more often than by chance."""
    return baskets.products_bought_together(SourceTables(spark, source_dir).raw("order_lines"))


def postcode_directory(spark: SparkSession, source_dir: str) -> DataFrame:
    """City, state and median position of every postcode."""
    return places.postcode_directory(SourceTables(spark, source_dir).raw("zip_points"))


def review_words(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words of review messages with the mean score of reviews that hold and that lack them."""
    return reviews.review_words(SourceTables(spark, source_dir).reviews())


def order_backlog_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders placed, delivered, waiting and overdue on each day."""
    return backlog.order_backlog_daily(SourceTables(spark, source_dir).orders())


def category_units_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Forecast units per category for the next three months, with a trial on the last three."""
    return forecast.category_units_forecast(category_monthly_units(spark, source_dir))


def late_delivery_risk(spark: SparkSession, source_dir: str) -> DataFrame:
    """Chance that each order since October 2024 arrives after the promised day."""
    inputs = SourceTables(spark, source_dir)
    return delivery_risk.late_delivery_risk(
        inputs.orders(), inputs.items(), inputs.customers(), inputs.raw("merchants"), RISK_CUT_OFF
    )
