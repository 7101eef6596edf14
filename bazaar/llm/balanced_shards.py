"""Shards of nearly equal bytes, with equal texts kept together.

Karmarkar-Karp differencing: every group of equal texts starts as a partial
partition that has all its bytes in one shard.  The two partial partitions with
the largest spread are combined again and again, the fullest shard of one with
the emptiest of the other, until one is left.

Tasks do so for a portion of the groups each.  That leaves one partial
partition per portion, a row of a few numbers, and these are combined in the
same way.  A group of copies is one item, whatever its number of rows.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.llm.columns import share_code
from bazaar.session import ensure_checkpoint_dir

SHARDS = 24
ROW_BYTES = 8
PORTION_GROUPS = 20_000
PORTION_ROWS = 100_000


def difference(loads: np.ndarray) -> np.ndarray:
    """For partial partitions (rows) of some shards (columns), the shard that each of their parts goes to."""
    count, shards = loads.shape
    order = np.argsort(-loads, axis=1, kind="stable")
    sums = list(np.take_along_axis(loads, order, axis=1))
    heap = [(int(x[-1] - x[0]), i) for i, x in enumerate(sums)]
    heapq.heapify(heap)
    steps = []
    while len(heap) > 1:
        first, second = heapq.heappop(heap)[1], heapq.heappop(heap)[1]
        joint = sums[first] + sums[second][::-1]
        sort = np.argsort(-joint, kind="stable")
        sums[first] = sums[second] = None
        joint = joint[sort]
        heapq.heappush(heap, (int(joint[-1] - joint[0]), len(sums)))
        steps.append((first, second, sort))
        sums.append(joint)
    places: list[np.ndarray | None] = [None] * len(sums)
    if sums:
        places[-1] = np.arange(shards)
    for made in range(len(steps) - 1, -1, -1):
        first, second, sort = steps[made]
        inner = np.empty(shards, np.int64)
        inner[sort] = places[count + made]
        places[first], places[second], places[count + made] = inner, inner[::-1], None
    found = np.empty((count, shards), np.int64)
    for i in range(count):
        found[i, order[i]] = places[i]
    return found


def assign_shards(spark: SparkSession, docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """A shard, and a slot within it, for each row of ``docs``.

    Returns ``doc_id``, ``size`` (UTF-8 bytes of the text and ``ROW_BYTES``),
    ``text_crc32``, ``shard`` and ``slot`` (from 0, without gaps).  A null text
    counts as empty.  Shards hold nearly equal bytes, unless a group of equal
    texts alone is larger than its share.
    """
    ensure_checkpoint_dir(spark)
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(
        "doc_id", (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), F.md5(text).alias("digest")
    ).checkpoint()
    groups = rows.groupBy("digest").agg(F.sum("size").alias("bytes")).checkpoint()
    portions = groups.count() // PORTION_GROUPS + 1
    portion = F.pmod(F.xxhash64("digest"), F.lit(portions)).cast("int").alias("portion")

    def divide(table: pa.Table) -> pa.Table:
        loads = np.zeros((len(table), shards), np.int64)
        loads[:, 0] = table["bytes"].to_numpy()
        return table.append_column("part", pa.array(difference(loads)[:, 0].astype(np.int32)))

    share_code(spark)
    fields = "digest string, bytes long, portion int, part int"
    parts = groups.select("digest", "bytes", portion).groupBy("portion").applyInArrow(divide, fields).checkpoint()
    loads = parts.groupBy("portion", "part").agg(F.sum("bytes").alias("bytes")).toPandas()
    numbers, row = np.unique(loads["portion"], return_inverse=True)
    table = np.zeros((len(numbers), shards), np.int64)
    table[row, loads["part"]] = loads["bytes"]
    places = difference(table)
    final = [(int(numbers[i]), part, int(places[i, part])) for i in range(len(numbers)) for part in range(shards)]
    final = spark.createDataFrame(final, "portion int, part int, shard int")
    shard = parts.join(final, ["portion", "part"]).select("digest", "shard")
    placed = rows.join(shard, "digest")
    # slots go on from one stretch of rows to the next, so no task sees a whole shard
    stretches = rows.count() // PORTION_ROWS + 1
    placed = placed.withColumn("stretch", F.pmod(F.xxhash64("doc_id", "digest"), F.lit(stretches)))
    counts = placed.groupBy("shard", "stretch").count()
    before = counts.select("shard", "stretch", F.expr("sum(count) over (partition by shard order by stretch) - count").alias("before"))
    within = F.expr("row_number() over (partition by shard, stretch order by doc_id, digest) - 1")
    numbered = placed.withColumn("within", within).join(before, ["shard", "stretch"])
    return numbered.select("doc_id", "size", "text_crc32", "shard", (F.col("before") + F.col("within")).cast("long").alias("slot"))


def shard_table(spark: SparkSession, docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """``assign_shards`` with the law that it keeps (``bytes``); shards aren't stable when their number grows."""
    return assign_shards(spark, docs, shards).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
