"""Connected components of a large graph, by joins and grouping only."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.session import ensure_checkpoint_dir


def connected_components(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the smallest node it is linked to) for each node of ``edges`` (``a``, ``b``: long).

    Each node points at its smallest neighbour; then links are moved from nodes
    to what these point at, until nothing moves.  Every round is checkpointed
    and costs two shuffles by node; neither side of a hub is collected, as each
    link carries one smallest value only.
    """
    ensure_checkpoint_dir(spark)
    edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct().checkpoint()
    before = None
    while True:
        # every larger neighbour of a node moves to the smallest one
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        # every smaller neighbour of a node moves to the smallest one
        least = larger.groupBy("a").agg(F.min("b").alias("low"))
        moved = larger.join(least, "a")
        smaller = moved.select(F.when(F.col("b") == F.col("low"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("low").alias("b"))
        edges = smaller.where("a != b").distinct().checkpoint()
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(roots)
