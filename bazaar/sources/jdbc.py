"""Copying a table into a relational database over JDBC.

``jdbc_replace`` overwrites the target table with the DataFrame's rows,
writing in batches of ``batch_size`` rows per round trip.  Each Spark task
opens its own connection, so the number of partitions bounds the number of
concurrent connections; ``max_connections`` coalesces the DataFrame to
protect the database.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

BATCH_SIZE = 10_000


def jdbc_replace(
    df: DataFrame,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    batch_size: int = BATCH_SIZE,
    max_connections: int | None = None,
) -> None:
    """Replace ``table`` at ``url`` with the rows of ``df``, ``batch_size`` rows per batch."""
    rows = df.coalesce(max_connections) if max_connections else df
    (
        rows.write.mode("overwrite")
        .option("batchsize", str(batch_size))
        .option("truncate", "false")
        .jdbc(url, table, properties=properties or {})
    )


def read_jdbc_table(spark, url: str, table: str, properties: dict[str, str] | None = None) -> DataFrame:
    """Read a relational table back over JDBC."""
    return spark.read.jdbc(url, table, properties=properties or {})
