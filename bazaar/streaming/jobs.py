"""Structured Streaming jobs: continuous loading and running aggregates.

All jobs run with ``trigger(availableNow=True)``: a run processes whatever
has arrived since the last run and stops, and the checkpoint folder keeps
the progress, so a scheduler can start the same job again at any time, and
a stop or a lost executor never loses or repeats input.

* ``load_raw_files_stream``: the paths of arriving ``<table>-*.csv`` files are
  streamed, and each file is loaded by the rules of the batch loader and
  added to its raw table in one rename.  A bad file adds nothing, is
  reported, and does not stop the files after it.
* ``order_fact_stream``: the order fact as a stream-static join of arriving
  orders with the payment totals, appended by the file sink.
* ``product_daily_units_stream`` and ``monthly_category_revenue_stream``:
  each micro-batch is aggregated on its own and stored as partial sums
  tagged with the batch id and a write attempt; a batch replayed after a
  failure is recognised by its id, and readers add up one attempt per
  batch.  No unbounded streaming state is kept, and the stored partial
  sums are exact decimals, so they add up to the batch result.

A run takes everything that has arrived as one micro-batch, so the static side
of a stream (payment totals, order dates, product labels) is read once per run,
and not at all when nothing has arrived.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.functions.dates import fill_epoch, utc_date, utc_month
from bazaar.operators import reporting, staging
from bazaar.operators.order_fact import FACT_COLUMNS, FACT_TIME_COLUMNS, payment_totals
from bazaar.sources import fs
from bazaar.sources.csv_ingest import FileOutcome, append_file
from bazaar.sources.registry import DEFAULT_REGISTRY, RAW_TABLES, Registry


#: Columns of Spark's binary file source; only the path is read.
FILE_SCHEMA = "path string, modificationTime timestamp, length long, content binary"
#: Export files per micro-batch; their paths are handed to the driver.
FILES_PER_BATCH = 1000


def _run_until_caught_up(writer, checkpoint: str) -> None:
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# Continuous loading of CSV exports ----------------------------------------------


def load_raw_files_stream(
    spark: SparkSession,
    watch_dir: str,
    raw_root: str,
    checkpoint_root: str,
    tables: tuple[str, ...] = RAW_TABLES,
    registry: Registry = DEFAULT_REGISTRY,
    archive_dir: str | None = None,
    parallel_files: int = 4,
    parallel_tables: int = 4,
) -> list[FileOutcome]:
    """Add every newly arrived export file to its raw table, once; return their outcomes.

    A file named ``<table>-*.csv`` feeds ``table``.  Headers, extra columns and
    damaged rows are treated as in the batch loader (``append_file``).  A file
    that failed is not tried again: correct it and let it arrive under a new
    name.  With ``archive_dir`` Spark moves each file there once its batch is
    committed, which keeps the watched folder, and so its listing, small.
    ``parallel_tables`` tables are loaded at a time, as each file is read by one task.
    """

    def loader(table: str, outcomes: list[FileOutcome]):
        def load(batch: DataFrame, batch_id: int) -> None:
            paths = sorted(row.path for row in batch.collect())
            with ThreadPoolExecutor(max_workers=parallel_files) as pool:
                added = pool.map(
                    lambda path: append_file(spark, path, table, f"{raw_root}/{table}", f"batch{batch_id}", registry), paths
                )
                outcomes.extend(added)

        return load

    def run(table: str) -> list[FileOutcome]:
        outcomes: list[FileOutcome] = []
        reader = spark.readStream.format("binaryFile").schema(FILE_SCHEMA).option("pathGlobFilter", f"{table}-*.csv")
        if archive_dir:
            reader = reader.option("cleanSource", "archive").option("sourceArchiveDir", archive_dir)
        paths = reader.option("maxFilesPerTrigger", FILES_PER_BATCH).load(watch_dir).select("path")
        _run_until_caught_up(paths.writeStream.foreachBatch(loader(table, outcomes)), f"{checkpoint_root}/{table}")
        return outcomes

    with ThreadPoolExecutor(max_workers=max(1, parallel_tables)) as pool:
        return [outcome for found in pool.map(run, tables) for outcome in found]


def raw_table_counts(spark: SparkSession, raw_root: str, tables: tuple[str, ...] = RAW_TABLES) -> DataFrame:
    """``table_name``, ``row_count`` of the streamed raw tables, as one lazy job."""
    counts = [
        spark.read.parquet(f"{raw_root}/{t}").agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(t).alias("table_name"), "row_count"
        )
        for t in tables
    ]
    return reduce(DataFrame.unionByName, counts)


# The order fact from a stream of orders -------------------------------------------


def raw_table_stream(spark: SparkSession, folder: str, table: str, registry: Registry = DEFAULT_REGISTRY) -> DataFrame:
    """Stream of raw rows from Parquet files arriving in ``folder``."""
    return spark.readStream.schema(registry.schema(table)).parquet(folder)


def order_fact_stream(
    spark: SparkSession, orders_dir: str, staged_payments: DataFrame, fact_path: str, checkpoint: str
) -> None:
    """Append each arriving order to the stored fact once, with its total paid.

    The payments are a static table; every micro-batch of orders is left
    joined to the payment totals, so late, tied and unparseable orders are
    all written.
    """
    orders = staging.stage_orders(raw_table_stream(spark, orders_dir, "order_headers"))
    fact = orders.join(payment_totals(staged_payments), "order_id", "left").select(
        "order_id",
        "customer_id",
        "order_status",
        *[fill_epoch(F.col(c)).alias(c) for c in FACT_TIME_COLUMNS],
        F.coalesce(F.col("paid").cast("double"), F.lit(0.0)).alias("total_amount"),
    )
    writer = fact.select(*FACT_COLUMNS).writeStream.format("parquet").option("path", fact_path)
    _run_until_caught_up(writer, checkpoint)


# Running aggregates as idempotent per-batch partial sums ------------------------------


def _append_partials(partials: DataFrame, batch_id: int, path: str) -> None:
    """Store a batch's sums in a folder of their own; Spark marks it as complete after the last file."""
    partials.write.parquet(f"{path}/batch_id={batch_id}/attempt={uuid.uuid4().hex}")


def read_partials(spark: SparkSession, path: str) -> DataFrame:
    """Stored partial sums: one complete write attempt per batch; what a crash left behind is ignored."""
    complete = []
    for batch, is_dir, _ in fs.list_entries(spark, path):
        attempts = [name for name, _, _ in fs.list_entries(spark, f"{path}/{batch}")] if is_dir else []
        complete += [f"{path}/{batch}/{name}" for name in attempts if fs.exists(spark, f"{path}/{batch}/{name}/_SUCCESS")][:1]
    return spark.read.parquet(*complete)


def _run_batches(lines: DataFrame, summarise, path: str, checkpoint: str) -> None:
    def each_batch(batch: DataFrame, batch_id: int) -> None:
        _append_partials(summarise(batch), batch_id, path)

    _run_until_caught_up(lines.writeStream.foreachBatch(each_batch), checkpoint)


def product_daily_units_stream(
    spark: SparkSession, lines_dir: str, staged_orders: DataFrame, partials_path: str, checkpoint: str
) -> None:
    """Keep daily units and revenue per product as order lines stream in."""
    dates = staged_orders.select("order_id", utc_date(F.col("order_purchase_timestamp")).alias("order_date"))

    def summarise(batch: DataFrame) -> DataFrame:
        items = staging.stage_order_items(batch).select(
            "order_id", "product_id", reporting.exact_price().alias("price_exact")
        )
        return (
            items.join(dates, "order_id")
            .groupBy("product_id", "order_date")
            .agg(F.count(F.lit(1)).alias("units"), F.sum("price_exact").alias("revenue"))
        )

    _run_batches(raw_table_stream(spark, lines_dir, "order_lines"), summarise, partials_path, checkpoint)


def product_daily_units(spark: SparkSession, partials_path: str) -> DataFrame:
    """Current daily units and revenue per product from the stored partial sums."""
    return (
        read_partials(spark, partials_path)
        .groupBy("product_id", "order_date")
        .agg(
            F.sum("units").alias("total_units_sold"),
            F.coalesce(F.sum("revenue").cast("double"), F.lit(0.0)).alias("total_revenue"),
        )
    )


def monthly_category_revenue_stream(
    spark: SparkSession,
    lines_dir: str,
    purchases: DataFrame,
    staged_products: DataFrame,
    staged_translations: DataFrame,
    partials_path: str,
    checkpoint: str,
) -> None:
    """Keep monthly category revenue up to date as order lines stream in.

    ``purchases`` holds ``order_id`` and the filled purchase time of the
    order fact.  Each batch is summed per (product, month) before the
    label lookup, as in the batch job.
    """
    months = purchases.select("order_id", utc_month(F.col("order_purchase_timestamp")).alias("order_month"))
    labels = reporting.labelled_products(staged_products, staged_translations).where(
        F.col("product_category_name_english").isNotNull()
    )
    lines = raw_table_stream(spark, lines_dir, "order_lines")
    _run_batches(lines, _category_summary(months, labels), partials_path, checkpoint)


def _category_summary(months: DataFrame, labels: DataFrame):
    """Per micro-batch: revenue per month and English label, summed per product first."""

    def summarise(batch: DataFrame) -> DataFrame:
        items = staging.stage_order_items(batch).select(
            "order_id", "product_id", reporting.exact_price().alias("price_exact")
        )
        per_product = (
            items.join(months, "order_id")
            .where(F.col("order_month").isNotNull())
            .groupBy("product_id", "order_month")
            .agg(F.sum("price_exact").alias("revenue"))
        )
        return (
            per_product.join(labels, "product_id")
            .groupBy("order_month", F.col("product_category_name_english").alias("product_category"))
            .agg(F.sum("revenue").alias("revenue"))
        )

    return summarise


def monthly_category_revenue_current(spark: SparkSession, partials_path: str) -> DataFrame:
    """Current monthly category revenue from the stored partial sums."""
    return (
        read_partials(spark, partials_path)
        .groupBy("order_month", "product_category")
        .agg(F.sum("revenue").cast("double").alias("total_revenue"))
    )
