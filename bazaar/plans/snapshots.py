"""The history of every order across successive full exports.

Each export of the orders replaces the one before, so what an order looked like
earlier is lost from the raw layer.  Here it is kept: ``record_export`` compares an
export with the latest version of each order and appends only orders that are new
or differ.  Nothing stored is written again: until when a version was valid follows
from the version after it, when the history is read.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bazaar.sources.registry import RAW_COLUMNS
from bazaar.sources.sinks import append_by_target_columns, sorted_write
from bazaar.sources.versions import read_table, table_exists

COLUMNS = RAW_COLUMNS["order_headers"]


def _latest(history: DataFrame) -> DataFrame:
    """The latest version of each order as a struct, by one aggregate without a sort of the history."""
    return history.groupBy("order_id").agg(F.max_by(F.struct(*COLUMNS), F.struct("valid_from", "recorded")).alias("latest"))


def record_export(spark: SparkSession, path: str, export: DataFrame, taken_on: dt.date) -> int:
    """Add a full export of the raw orders to the history at ``path``; return the versions added.

    An order gets a version when it first appears and when any of its columns
    differs from its latest version (exact text, NULL equals NULL).  Recording the
    latest export again adds nothing; a corrected export of the same day takes the
    place of that day's versions.  Exports must come in the order of their dates.
    Of repeated rows of one order in an export the greatest counts.
    """
    row = F.struct(*COLUMNS)
    orders = export.groupBy("order_id").agg(F.max(row).alias("row")).withColumnRenamed("order_id", "id")
    known = table_exists(spark, path)
    recorded = 1
    if known:
        history = read_table(spark, path)
        last_day, last = history.agg(F.max("valid_from"), F.max("recorded")).first()
        if last_day is not None and taken_on < last_day:
            raise ValueError(f"the export of {taken_on} is older than the recorded one of {last_day}")
        recorded = (last or 0) + 1
        orders = orders.join(_latest(history), F.col("id").eqNullSafe(F.col("order_id")), "left").where(~F.col("row").eqNullSafe(F.col("latest")))
    versions = orders.select("row.*", F.lit(taken_on).alias("valid_from"), F.lit(recorded).alias("recorded"))
    if known:
        return append_by_target_columns(spark, versions, path)
    return sorted_write(spark, versions, path, ("order_id",))


def order_history(spark: SparkSession, path: str) -> DataFrame:
    """One row per order and version with ``valid_from`` and ``valid_to`` (NULL for the latest)."""
    following = Window.partitionBy("order_id").orderBy("valid_from", "recorded")
    dated = read_table(spark, path).withColumn("valid_to", F.lead("valid_from").over(following))
    current = F.col("valid_to").isNull() | (F.col("valid_to") > F.col("valid_from"))
    return dated.where(current).select("order_id", "valid_from", "valid_to", *[c for c in COLUMNS if c != "order_id"])
