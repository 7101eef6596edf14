"""Readers for raw tables kept as Parquet.

A raw table is an all-text table with the registered columns.  Exports that
were already converted to Parquet live in one folder as ``<table>.parquet``
(a file or a folder of part files); a warehouse keeps them under its raw
layer.  Both readers return the registered columns in registry order, so a
column that was added to an export is ignored and a missing one fails early.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from bazaar.sources import fs
from bazaar.sources.registry import DEFAULT_REGISTRY, Registry


def conform(df: DataFrame, table: str, registry: Registry = DEFAULT_REGISTRY) -> DataFrame:
    """Select a raw table's registered columns, in order, as strings."""
    return df.selectExpr(*[f"CAST(`{c}` AS STRING) AS `{c}`" for c in registry.columns[table]])


_schemas: dict[tuple[str, int], StructType] = {}


def known_schema(spark: SparkSession, path: str) -> StructType:
    """The schema of the Parquet data at ``path``, read from the files once, until these change.

    Finding a schema takes a Spark job, which a report over five tables would
    otherwise run five times each time it is asked for.
    """
    key = (path, fs.state(spark, path))
    if key not in _schemas:
        if len(_schemas) > 1000:
            _schemas.clear()
        _schemas[key] = spark.read.parquet(path).schema
    return _schemas[key]


class ExportFolder:
    """Raw tables stored as ``<folder>/<table>.parquet``."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        registry: Registry = DEFAULT_REGISTRY,
        suffix: str = ".parquet",
    ) -> None:
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.registry = registry
        self.suffix = suffix

    def path(self, table: str) -> str:
        return f"{self.folder}/{table}{self.suffix}"

    def table(self, table: str) -> DataFrame:
        path = self.path(table)
        schema = known_schema(self.spark, path)
        rows = self.spark.read.schema(schema).parquet(path)
        found = [(f.name, f.dataType) for f in schema.fields]
        wanted = [(f.name, f.dataType) for f in self.registry.schema(table).fields]
        return rows if found == wanted else conform(rows, table, self.registry)

    __call__ = table


def read_raw(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """One raw table from a folder of ``<table>.parquet`` exports."""
    return ExportFolder(spark, folder).table(table)
