"""Exact medians and score limits over whole tables, however uneven the groups.

Both come from positions in a range-partitioned sort, so that neither a group that
holds a third of all rows nor the table as a whole ever reaches a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bazaar.operators.insights import with_positions
from bazaar.session import ensure_checkpoint_dir


def group_medians(rows: DataFrame, keys: list[str], value: str) -> DataFrame:
    """The median of ``value`` per group: the mean of the middle two if their number is even.

    NULL values are left out, and a group without values has no row.
    """
    known = rows.select(*keys, value).where(F.col(value).isNotNull())
    placed = with_positions(known, [F.asc_nulls_first(k) for k in keys] + [F.asc(value)])
    groups = placed.groupBy(*keys).agg(F.min("position").alias("first"), F.count(F.lit(1)).alias("n"))
    middle = F.array_distinct(F.array(F.expr("first + (n - 1) div 2"), F.expr("first + n div 2")))
    wanted = groups.select(F.explode(middle).alias("position"))
    return placed.join(wanted, "position").groupBy(*keys).agg(F.avg(value).alias(value))


def score_limits(rows: DataFrame, value: str, levels: int) -> list:
    """The least value for each score from 2 to ``levels``; None where no value reaches it.

    The score of a value is 1 plus the whole part of ``levels * b / n``, where ``b``
    of ``n`` rows have a smaller value.  Rows are counted per distinct value first;
    running counts come from ranges of values.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    counts = rows.groupBy(value).agg(F.count(F.lit(1)).alias("n")).repartitionByRange(value)
    counts = counts.withColumn("range", F.spark_partition_id()).checkpoint()
    ranges = counts.groupBy("range").agg(F.sum("n").alias("in_range"))
    before = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    # one row per range
    ranges = ranges.select("range", F.coalesce(F.sum("in_range").over(before), F.lit(0)).alias("before"))
    within = Window.partitionBy("range").orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    lower = F.col("before") + F.coalesce(F.sum("n").over(within), F.lit(0))
    ranked = counts.join(F.broadcast(ranges), "range").select(value, lower.alias("lower"))
    total = counts.agg(F.sum("n")).first()[0] or 0
    limits = [F.min(F.when(F.col("lower") * levels >= score * total, F.col(value))) for score in range(1, levels)]
    return list(ranked.agg(*limits).first())
