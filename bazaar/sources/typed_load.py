"""Loading exports into typed tables without a registry: each column's type follows from its values."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.functions.parsing import double_text, integer_text
from bazaar.session import ensure_checkpoint_dir
from bazaar.sources.csv_ingest import read_csv_strings
from bazaar.sources.sinks import replace_table
from bazaar.sources.versions import read_table

#: Texts that stand for a missing value.
MISSING = ("NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None")
#: Rows by which most text columns are told before all rows are tested.
FIRST_ROWS = 1000


def typed_by_values(rows: DataFrame) -> DataFrame:
    """All-text ``rows`` with each column as ``bigint``, ``double`` or text.

    A column is ``bigint`` if no value is missing and all are integers, ``double``
    if all that are there are numbers, and stays text otherwise.  One value decides
    that a column isn't numeric, so the pass over all rows tests only those columns
    that the first rows leave open.
    """
    known = rows.select(*[F.when(~F.col(c).isin(*MISSING), F.col(c)).alias(c) for c in rows.columns])
    tests = {}
    for i, c in enumerate(known.columns):
        integer, number = F.expr(integer_text(f"`{c}`")), F.expr(double_text(f"`{c}`"))
        tests[f"integers_{i}"] = F.bool_and(integer.isNotNull())
        tests[f"numbers_{i}"] = F.bool_and(F.col(c).isNull() | number.isNotNull())
    for some in (rows.sparkSession.createDataFrame(known.take(FIRST_ROWS), known.schema), known):
        if tests:
            found = some.agg(*[test.alias(name) for name, test in tests.items()]).first()
            tests = {name: test for name, test in tests.items() if found[name]}
    typed = []
    for i, c in enumerate(known.columns):
        text = integer_text(f"`{c}`") if f"integers_{i}" in tests else double_text(f"`{c}`") if f"numbers_{i}" in tests else f"`{c}`"
        typed.append(F.expr(text).alias(c))
    return known.select(*typed)


def load_typed(spark: SparkSession, csv_dir: str, root: str, tables: tuple[str, ...], multi_line: bool = True) -> None:
    """Load ``<table>.csv`` of each table, in order, into ``root/<table>``, replacing it.

    The first file that is missing or can't be read ends the load with its error;
    the tables before it are loaded by then, and those after it are as they were.
    """
    ensure_checkpoint_dir(spark)
    for table in tables:
        # parsed once; finding the types and writing the table both read the rows from the checkpoint
        rows = read_csv_strings(spark, f"{csv_dir.rstrip('/')}/{table}.csv", multi_line=multi_line).checkpoint()
        replace_table(spark, typed_by_values(rows), f"{root}/{table}")


def describe_typed(spark: SparkSession, root: str, tables: tuple[str, ...]) -> DataFrame:
    """One row per table and column as stored: position, type, rows and missing values."""
    parts = []
    for table in tables:
        rows = read_table(spark, f"{root}/{table}")
        counts = rows.agg(F.count(F.lit(1)).alias("row_count"), *[F.count(c).alias(f"present_{i}") for i, c in enumerate(rows.columns)])
        columns = [
            F.struct(
                F.lit(table).alias("table_name"),
                F.lit(field.name).alias("column_name"),
                F.lit(i + 1).cast("long").alias("position"),
                F.lit(field.dataType.simpleString()).alias("data_type"),
                F.col("row_count"),
                (F.col("row_count") - F.col(f"present_{i}")).alias("null_count"),
            )
            for i, field in enumerate(rows.schema.fields)
        ]
        parts.append(counts.select(F.inline(F.array(*columns))))
    return reduce(DataFrame.union, parts)
