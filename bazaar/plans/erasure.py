"""Erasing people from everything that is stored, while sales figures stay.

Each table is written anew without the personal data and keeps no older version, so
the data is gone from the files too.  The tables by which a person's other rows are
found come last: an erasure that stopped midway is completed by running it again.
Data folders written by earlier runs of the program are not removed by the library
(see ``versions.unused_data``); they must be deleted for the erasure to be complete.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.plans.storage import FACT_ORDER_KEYS
from bazaar.plans.update import TABLE_KEYS
from bazaar.plans.warehouse import Warehouse
from bazaar.session import ensure_checkpoint_dir
from bazaar.sources import versions

REPORT = "table_name string, rows_deleted long, rows_changed long, row_count long"
TEXTS = ("review_comment_title", "review_comment_message")


def _flagged(rows: DataFrame, column: str, ids: DataFrame) -> DataFrame:
    """``rows`` with ``hit``: whether ``column`` holds one of ``ids``."""
    return rows.join(ids.select(F.col("id"), F.lit(True).alias("hit")), F.col(column) == F.col("id"), "left").select(
        *rows.columns, F.coalesce("hit", F.lit(False)).alias("hit")
    )


def _rewrite(
    wh: Warehouse, layer: str, name: str, flagged: DataFrame, hits: int, emptied: tuple[str, ...] = (), sort_keys: tuple[str, ...] | None = None
) -> tuple[str, int, int, int]:
    """Empty the given columns of hit rows, or delete these rows if none is given; nothing is written without ``hits``."""
    path, columns = wh.path(name, layer), [c for c in flagged.columns if c != "hit"]
    if hits:
        left = flagged.withColumns({c: F.when(~F.col("hit"), F.col(c)) for c in emptied}) if emptied else flagged.where("not hit")
        rows = wh.replace(left.select(*columns), name, layer, sort_keys=sort_keys, operation="erase", keep=1)["rows"]
    else:
        rows, stored = wh.read(name, layer).count(), versions.current_version(wh.spark, path)
        if stored and len(versions.kept_versions(wh.spark, path)) > 1:
            versions.commit(wh.spark, path, "erase", stored.parts, stored.schema, keep=1)
    return (name, 0 if emptied else hits, hits if emptied else 0, rows)


def erase_people(spark: SparkSession, root: str, people: DataFrame) -> DataFrame:
    """Erase the ``customer_unique_id`` values of ``people`` from the warehouse at ``root``.

    Their buyer records and revenue rows are deleted.  Their orders stay without a
    ``customer_id``, and reviews of these orders without title and message.  Returns
    the rows deleted, changed and left per table.  Erasing the same people again
    changes nothing.
    """
    ensure_checkpoint_dir(spark)
    wh = Warehouse(spark, root)
    ids = people.select(F.col("customer_unique_id").alias("id")).where("id is not null").distinct()
    records, revenue = wh.read("buyer_records", "raw"), wh.read("customer_revenue", "reporting")
    raw_orders, fact, reviews = wh.read("order_headers", "raw"), wh.read("order_fact", "reporting"), wh.read("order_reviews", "raw")
    # Written out, as the tables they come from are about to change.  Each id comes with
    # its rows in these tables, which then needn't be read once more to count them.
    found = _flagged(records, "customer_unique_id", ids).where("hit").groupBy(F.col("customer_id").alias("id"))
    found = found.agg(F.count(F.lit(1)).alias("records")).checkpoint()
    customers = found.where("id is not null").select("id")
    theirs = [
        _flagged(rows, "customer_id", customers).where("hit").select(F.col("order_id").alias("id"), F.lit(in_fact).alias("in_fact"))
        for rows, in_fact in ((raw_orders, False), (fact, True))
    ]
    found_orders = theirs[0].union(theirs[1]).groupBy("id")
    found_orders = found_orders.agg(F.count_if(~F.col("in_fact")).alias("raw"), F.count_if("in_fact").alias("fact")).checkpoint()
    orders = found_orders.where("id is not null").select("id")

    in_records = found.agg(F.sum("records")).first()[0] or 0
    in_raw, in_fact = (n or 0 for n in found_orders.agg(F.sum("raw"), F.sum("fact")).first())
    with_text = reviews.where(F.coalesce(*TEXTS).isNotNull()).select("order_id")
    in_reviews = _flagged(with_text, "order_id", orders).where("hit").count()
    in_revenue = _flagged(revenue.select("customer_unique_id"), "customer_unique_id", ids).where("hit").count()
    report = [
        _rewrite(wh, "raw", "order_reviews", _flagged(reviews, "order_id", orders), in_reviews, TEXTS),
        _rewrite(wh, "reporting", "order_fact", _flagged(fact, "customer_id", customers), in_fact, ("customer_id",), FACT_ORDER_KEYS),
        _rewrite(wh, "raw", "order_headers", _flagged(raw_orders, "customer_id", customers), in_raw, ("customer_id",)),
        _rewrite(wh, "reporting", "customer_revenue", _flagged(revenue, "customer_unique_id", ids), in_revenue,
                 sort_keys=TABLE_KEYS["customer_revenue"][:1]),
        _rewrite(wh, "raw", "buyer_records", _flagged(records, "customer_unique_id", ids), in_records),
    ]
    return spark.createDataFrame(report, REPORT)
