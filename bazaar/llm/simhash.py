"""SimHash near-duplicates: 64-bit fingerprints linked by a trie self-join.

A fingerprint bit is set if over half the word shingles of a text have it set
in their hash.  Distinct fingerprints form a binary trie.  Pairs of its nodes
are visited together from the top: each step down appends a bit to both sides
and counts the bits that differ, and a pair that has spent the allowed distance
is left.  The top levels deal the pairs of subtrees out to tasks; a task visits
its pair level by level, with each node a range of a sorted array.

Tasks return links that keep linked fingerprints together, not all pairs: each
fingerprint points at the smallest one that it is linked to within the task.
Groups of thousands of copies so give as many links as they have fingerprints.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.llm.columns import annotate, row_id, share_code, unused_name
from bazaar.llm.components import connected_components
from bazaar.session import ensure_checkpoint_dir

SHINGLE = 3
DISTANCE = 3
SEED = 42
SUBTREE_ROWS = 20_000
#: Node pairs visited at once.  This bounds memory, as each step makes up to four pairs of one.
PAIRS_AT_ONCE = 1 << 16
HASHES_AT_ONCE = 1 << 16


def fingerprint(text: bytes, shingle: int = SHINGLE) -> int:
    """The fingerprint of a text, zero for one without words."""
    words = text.lower().split()
    if not words:
        return 0
    joined = map(b" ".join, zip(*[words[i:] for i in range(shingle)], strict=False)) if len(words) >= shingle else [b" ".join(words)]
    hashes = np.fromiter((xxhash.xxh64_intdigest(x, SEED) for x in joined), np.uint64)
    ones = np.zeros(64, np.int64)
    for start in range(0, len(hashes), HASHES_AT_ONCE):
        part = hashes[start : start + HASHES_AT_ONCE]
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.uint64)[0])


def _fingerprints(shingle: int, piece: pa.RecordBatch) -> dict[str, pa.Array]:
    texts = piece.column("text").cast(pa.binary() if pa.types.is_string(piece.column("text").type) else pa.large_binary())
    found = np.array([fingerprint(text or b"", shingle) for text in texts.to_pylist()], np.uint64)
    return {"fingerprint": pa.array(found.view(np.int64))}


def add_fingerprints(docs: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """``docs`` with the SimHash ``fingerprint`` of each text (a long that holds the 64 bits)."""
    return annotate(docs, "fingerprint long", partial(_fingerprints, shingle))


def linked(left: np.ndarray, right: np.ndarray, distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places of all pairs at most ``distance`` bits apart, from two sorted arrays, in portions.

    A node is a range of an array whose values share their leading bits.  A
    portion holds ``PAIRS_AT_ONCE`` node pairs at most and goes on to the end
    before the next one, so that memory is bounded.
    """
    whole = [np.array([x], np.int64) for x in (0, len(left), 0, len(right), 0)]
    todo = [(64, whole)] if len(left) and len(right) else []
    while todo:
        bit, nodes = todo.pop()
        if bit == 0:
            yield nodes[0], nodes[2]
            continue
        bit -= 1
        a0, a1, b0, b1, spent = nodes
        one = np.uint64(1 << bit)
        a_mid, b_mid = (_split(values, lo, hi, one) for values, lo, hi in ((left, a0, a1), (right, b0, b1)))
        parts = []
        for la, ha, lb, hb, cost in (
            (a0, a_mid, b0, b_mid, 0),
            (a_mid, a1, b_mid, b1, 0),
            (a0, a_mid, b_mid, b1, 1),
            (a_mid, a1, b0, b_mid, 1),
        ):
            alive = (la < ha) & (lb < hb) & (spent + cost <= distance)
            parts.append([x[alive] for x in (la, ha, lb, hb, spent + cost)])
        joined = [np.concatenate(x) for x in zip(*parts, strict=True)]
        # pairs of single values need no further steps: count their bits at once
        single = (joined[1] - joined[0] == 1) & (joined[3] - joined[2] == 1)
        a, b = joined[0][single], joined[2][single]
        near = np.bitwise_count(left[a] ^ right[b]) <= distance
        if near.any():
            yield a[near], b[near]
        joined = [x[~single] for x in joined]
        for start in range(0, len(joined[0]), PAIRS_AT_ONCE):
            todo.append((bit, [x[start : start + PAIRS_AT_ONCE] for x in joined]))


def _split(values: np.ndarray, low: np.ndarray, high: np.ndarray, one: np.uint64) -> np.ndarray:
    """Where the values of each range begin to have the bit ``one`` set."""
    first = (values[low] & ~(one | (one - np.uint64(1)))) | one
    return np.clip(np.searchsorted(values, first), low, high)


def smallest_linked(values: np.ndarray, portions: Iterator[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """For each value, the place of the first one that the pairs connect it with."""
    root = np.arange(len(values))
    for a, b in portions:
        while True:
            ra, rb = root[a], root[b]
            apart = ra != rb
            if not apart.any():
                break
            a, b, ra, rb = a[apart], b[apart], ra[apart], rb[apart]
            np.minimum.at(root, np.maximum(ra, rb), np.minimum(ra, rb))
            while not np.array_equal(root[root], root):
                root = root[root]
    return root


def _links(distance: int, key: tuple, table: pa.Table) -> pa.Table:
    values = np.unique(table["fingerprint"].to_numpy()).view(np.uint64)
    values.sort()
    low, high = (np.uint64(part.as_py() & ((1 << 64) - 1)) for part in key[:2])
    bits = np.uint64(key[2].as_py())
    prefix = values >> (np.uint64(64) - bits) if bits else np.zeros(len(values), np.uint64)
    left, right = np.flatnonzero(prefix == low), np.flatnonzero(prefix == high)
    pairs = ((left[a], right[b]) for a, b in linked(values[left], values[right], distance))
    root = smallest_linked(values, pairs)
    moved = np.flatnonzero(root != np.arange(len(values)))
    return pa.table({"a": values[moved].view(np.int64), "b": values[root[moved]].view(np.int64)})


def link_fingerprints(fingerprints: DataFrame, distance: int = DISTANCE, subtree_rows: int = SUBTREE_ROWS) -> DataFrame:
    """Links (``a``, ``b``) that connect all ``fingerprint`` values at most ``distance`` bits apart."""
    values = fingerprints.select("fingerprint").where("fingerprint is not null").distinct()
    bits = max(0, (values.count() // subtree_rows).bit_length())
    prefix = F.shiftrightunsigned("fingerprint", 64 - bits) if bits else F.lit(0).cast("long")
    masks = [m for m in range(1 << bits) if m.bit_count() <= distance]
    other = F.explode(F.array(*[F.lit(m).cast("long") for m in masks])).alias("mask")
    dealt = values.select("fingerprint", prefix.alias("prefix"), other).select(
        "fingerprint",
        F.least("prefix", F.col("prefix").bitwiseXOR(F.col("mask"))).alias("low"),
        F.greatest("prefix", F.col("prefix").bitwiseXOR(F.col("mask"))).alias("high"),
        F.lit(bits).alias("bits"),
    )

    def links(key: tuple, table: pa.Table) -> pa.Table:
        return _links(distance, key, table)

    share_code(values.sparkSession)
    return dealt.groupBy("low", "high", "bits").applyInArrow(links, "a long, b long")


def near_copies(spark: SparkSession, docs: DataFrame, shingle: int = SHINGLE, distance: int = DISTANCE) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` for each row of ``docs``.

    ``component_id`` is the smallest ``doc_id`` that links of at most
    ``distance`` bits lead to.  A null text has no words; texts without words
    share fingerprint zero and are linked like others.  A row without a
    ``doc_id`` is known by a large id made from its text.
    """
    ensure_checkpoint_dir(spark)
    rows = docs.select("doc_id", row_id().alias("id"), F.xxhash64("text").alias("digest"), "text")
    prints = add_fingerprints(rows, shingle).select("doc_id", "id", "digest", "fingerprint").checkpoint()
    roots = connected_components(spark, link_fingerprints(prints, distance))
    least = prints.groupBy("fingerprint").agg(F.min("id").alias("least"))
    grouped = least.join(roots, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "least", F.coalesce("root", "fingerprint").alias("root")
    )
    named = grouped.groupBy("root").agg(F.min("least").alias("component_id"))
    classes = grouped.join(named, "root").select("fingerprint", "component_id", "root")
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return prints.join(classes, "fingerprint").select("doc_id", digits.alias("fingerprint"), "component_id", "id", "digest", "root")


def first_of_each(spark: SparkSession, docs: DataFrame, shingle: int = SHINGLE, distance: int = DISTANCE) -> DataFrame:
    """One row of ``docs`` for each group of near-copies: that of the smallest id (any one of repeated rows).

    Rows are known by id and text, so different texts that share an id both stay.
    """
    found = near_copies(spark, docs, shingle, distance)
    key = [unused_name(docs, "first_id"), unused_name(docs, "first_digest")]
    firsts = found.groupBy("root").agg(F.min(F.struct("id", "digest")).alias("first")).select("first.*").toDF(*key)
    marked = docs.withColumns(dict(zip(key, [row_id(), F.xxhash64("text")], strict=True)))
    return marked.join(firsts, key, "left_semi").dropDuplicates(key).drop(*key)
