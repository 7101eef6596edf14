"""Removal of long strings that an earlier document already has.

Every string of ``LENGTH`` bytes that also starts in a document with a smaller
id is removed, wherever it stands; strings are judged on the texts as given.

The suffixes of all texts are too many to sort at once, so they are sorted in
buckets, with the help of a cover sample: some positions are picked such that
every string of ``LENGTH`` bytes holds one, and equal strings hold it at the
same place.  (A position is picked if the hash of the ``GRAM`` bytes there is the
least of a window.)  Then:

1. Samples are brought together by their hash.  Those that occur in one
   document only leave: no string around them repeats.
2. The others fetch the bytes around them from their texts.
3. Each bucket of samples ranks its suffixes: for every place that a string may
   start at before the sample, equal strings find the smallest id among them.
   Strings are compared by hash and then byte by byte.
4. What the buckets found returns to the texts, which drop the covered bytes.

Each distinct text takes part once, under its smallest id: copies are folded in
every task before texts are shuffled.  The outcome is then joined to all rows, where
later copies of a text of ``LENGTH`` bytes or more are removed as a whole.  So large
groups of copies cost no more than one text.

Rows between the steps carry packed arrays, one per bucket and portion of text.
The number of buckets follows from the size of the table, so that a bucket fits
into the memory of a task at any size.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.llm.columns import pieces, row_id, share_code
from bazaar.llm.word_arrays import covered, mix, row_sums, text_bytes, window_minima

LENGTH = 50
GRAM = 20
BUCKET_BYTES = 16 << 20
PORTION = 1 << 19
#: Samples are told apart by so many bits; chance matches cost work, not correctness.
HASH_BITS = np.uint64((1 << 48) - 1)
PACKED = "bucket int, docs binary, counts binary, places binary, values binary"


def planes(values: np.ndarray) -> bytes:
    """The bytes of an array, compressed, with all first bytes first, then all second ones: so they pack best."""
    return zstandard.compress(np.ascontiguousarray(values).view(np.uint8).reshape(len(values), -1).T.tobytes(), 1)


def from_planes(data: bytes, kind: type) -> np.ndarray:
    return np.ascontiguousarray(byte_rows(data, np.dtype(kind).itemsize)).reshape(-1).view(kind)


def byte_rows(data: bytes, width: int) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(data), np.uint8).reshape(width, -1).T


_held: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []


def _powers(size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """At least ``size`` powers of the hash's base and of its inverse, and a number for each byte."""
    if not _held or len(_held[0][0]) < size:
        _held[:] = [_make_powers(size)]
    return _held[0]


def _make_powers(size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    base = 0x9E3779B97F4A7C17
    steps = np.repeat(np.array([[base], [pow(base, -1, 1 << 64)]], np.uint64), size, axis=1)
    steps[:, 0] = 1
    values = np.random.default_rng(20).integers(1, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
    return *np.cumprod(steps, axis=1), values


def gram_hashes(data: np.ndarray, gram: int) -> np.ndarray:
    """A hash of the ``gram`` bytes from each place on."""
    up, down, values = _powers(1 << max(16, len(data).bit_length()))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(values[data] * up[: len(data)], out=sums[1:])
    return mix((sums[gram:] - sums[:-gram]) * down[: max(0, len(data) - gram + 1)])


def packed(buckets: np.ndarray, docs: np.ndarray, places: np.ndarray, values: np.ndarray) -> pa.RecordBatch:
    """One row per bucket with its entries; ``docs`` holds an id and a text digest for each entry, equal ones in a row."""
    order = np.argsort(buckets, kind="stable")
    buckets, docs, places, values = buckets[order], docs[order], places[order], values[order]
    cuts = np.append(np.flatnonzero(np.append(True, buckets[1:] != buckets[:-1])[: len(buckets)]), len(buckets))
    rows = []
    for a, b in zip(cuts[:-1], cuts[1:], strict=True):
        own = docs[a:b]
        first = np.flatnonzero(np.append(True, (own[1:] != own[:-1]).any(axis=1)))
        counts = np.diff(np.append(first, b - a)).astype(np.uint32)
        rows.append((int(buckets[a]), own[first].tobytes(), planes(counts), planes(places[a:b].astype(np.uint32)), planes(values[a:b])))
    columns = list(zip(*rows, strict=True)) or [[]] * 5
    kinds = [pa.int32(), *[pa.binary()] * 4]
    return pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(columns, kinds, strict=True)], names=["bucket", "docs", "counts", "places", "values"])


def unpacked(table: pa.Table, kind: type) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Documents, places and values of all entries in packed rows."""
    rows = [[x.as_py() for x in table[name]] for name in ("docs", "counts", "places", "values")]
    if not rows[0]:
        return np.zeros((0, 2), np.int64), np.zeros(0, np.uint32), np.zeros(0, kind)
    docs = [np.repeat(np.frombuffer(d, np.int64).reshape(-1, 2), from_planes(n, np.uint32), axis=0) for d, n in zip(rows[0], rows[1], strict=True)]
    return np.concatenate(docs), np.concatenate([from_planes(x, np.uint32) for x in rows[2]]), np.concatenate([from_planes(x, kind) for x in rows[3]])


def homes(docs: np.ndarray, count: int) -> np.ndarray:
    """The bucket of texts that each document lies in; ``distinct_texts`` computes the same in Spark."""
    return docs[:, 1] % count


def keys(docs: np.ndarray) -> np.ndarray:
    """One number for the id and digest of each document."""
    return mix(np.ascontiguousarray(docs[:, 0]).view(np.uint64)) ^ np.ascontiguousarray(docs[:, 1]).view(np.uint64)


def text_keys(texts: pa.Table) -> np.ndarray:
    return keys(np.stack([texts["id"].to_numpy(), texts["digest"].to_numpy()], axis=1))


def fold_copies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The first row of each text; at the end, a row without text for each that a smaller id had later."""
    least: dict[bytes, int] = {}
    lowered: dict[bytes, tuple[int, int]] = {}
    schema = None
    for batch in batches:
        schema = batch.schema
        fresh = []
        for key, own, digest in zip(*(batch[name].to_pylist() for name in ("key", "id", "digest")), strict=True):
            fresh.append(key not in least)
            if fresh[-1]:
                least[key] = own
            elif own < least[key]:
                least[key] = own
                lowered[key] = own, digest
        yield pa.RecordBatch.from_arrays(batch.filter(pa.array(fresh, pa.bool_())).columns, names=schema.names)
    if lowered:
        ids, digests = zip(*lowered.values(), strict=True)
        columns = {"id": ids, "digest": digests, "key": list(lowered), "text": [None] * len(ids)}
        yield pa.RecordBatch.from_arrays([pa.array(columns[field.name], field.type) for field in schema], names=schema.names)


def distinct_texts(texts: DataFrame, buckets: int) -> DataFrame:
    """One row per text with its smallest ``id``, dealt by ``bucket``.

    A text reaches its bucket once from each task at most; there the rows are joined up.
    """
    folded = texts.select("id", "digest", "key", "text").mapInArrow(fold_copies, "id long, digest long, key binary, text string")
    dealt = folded.withColumn("bucket", F.pmod("digest", F.lit(buckets)).cast("int")).repartition("bucket")
    return dealt.groupBy("bucket", "digest", "key").agg(F.min("id").alias("id"), F.max("text").alias("text"))


class Strings:
    """The steps for strings of a given length."""

    def __init__(self, length: int, gram: int, buckets: int):
        self.length, self.gram, self.buckets = length, gram, buckets
        self.before = length - gram  # a sample lies so many bytes at most after the start of a string

    def sample(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Step 1, on texts: the cover samples, packed by their hash."""
        held: list[tuple[np.ndarray, ...]] = []
        for batch in batches:
            for piece in pieces(batch, "text"):
                data, bounds = text_bytes(piece["text"])
                if len(data) < self.length:
                    continue
                hashes = gram_hashes(data, self.gram)
                places = np.flatnonzero(window_minima(hashes, self.before + 1))
                rows = np.searchsorted(bounds, places, side="right") - 1
                inside = (places + self.gram <= bounds[rows + 1]) & (np.diff(bounds)[rows] >= self.length)
                places, rows = places[inside], rows[inside]
                docs = np.stack([piece["id"].to_numpy(), piece["digest"].to_numpy()], axis=1)
                held.append((docs[rows], places - bounds[rows], hashes[places] & HASH_BITS))
                if sum(len(x[1]) for x in held) >= PORTION:
                    yield self.by_hash(held)
                    held = []
        if held:
            yield self.by_hash(held)

    def by_hash(self, held: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
        docs, places, hashes = (np.concatenate(x) for x in zip(*held, strict=True))
        return packed((hashes % np.uint64(self.buckets)).astype(np.int64), docs, places, hashes)

    def shared(self, table: pa.Table) -> pa.Table:
        """Step 1, on a bucket: the samples that more than one document has, packed by the homes of these."""
        docs, places, hashes = unpacked(table, np.uint64)
        order = np.argsort(hashes)
        first = np.flatnonzero(np.append(True, np.diff(hashes[order]) != 0))
        ids = docs[order, 0]
        several = np.minimum.reduceat(ids, first) != np.maximum.reduceat(ids, first)
        kept = np.sort(order[np.repeat(several, np.diff(np.append(first, len(order))))])
        return pa.Table.from_batches([packed(homes(docs[kept], self.buckets), docs[kept], places[kept], hashes[kept])])

    def located(self, texts: pa.Table, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The row of each entry's document, and flags of the entries whose document is among the texts."""
        own, wanted = text_keys(texts), keys(docs)
        order = np.argsort(own)
        rows = order[np.minimum(np.searchsorted(own[order], wanted), len(own) - 1)]
        return rows, own[rows] == wanted

    def surroundings(self, texts: pa.Table, entries: pa.Table) -> pa.Table:
        """Step 2: the bytes around each shared sample, packed by its hash."""
        docs, places, hashes = unpacked(entries, np.uint64)
        if not len(docs) or not len(texts):
            return pa.Table.from_batches([packed(np.zeros(0, np.int64), docs[:0], places[:0], hashes[:0])])
        rows, known = self.located(texts, docs)
        docs, places, hashes, rows = docs[known], places[known], hashes[known], rows[known]
        data, bounds = text_bytes(texts["text"].combine_chunks())
        padded = np.concatenate([np.zeros(self.before, np.uint8), data, np.zeros(self.length, np.uint8)])
        at = bounds[rows] + places
        around = np.lib.stride_tricks.sliding_window_view(padded, self.before + self.length)[at]
        left = np.minimum(places, self.before).astype(np.uint8)
        right = np.minimum(bounds[rows + 1] - at, self.length).astype(np.uint8)
        values = np.concatenate([hashes.view(np.uint8).reshape(-1, 8), left[:, None], right[:, None], around], axis=1)
        order = np.lexsort((docs[:, 1], docs[:, 0]))
        return pa.Table.from_batches([packed((hashes % np.uint64(self.buckets)).astype(np.int64)[order], docs[order], places[order], values[order])])

    def ranked(self, table: pa.Table) -> pa.Table:
        """Step 3: which strings around each sample a smaller id has too, as bits by the distance of their start."""
        width = 8 + 2 + self.before + self.length
        docs, places, flat = unpacked_rows(table, width)
        hashes = np.ascontiguousarray(flat[:, :8]).view(np.uint64)[:, 0]
        left, right, around = flat[:, 8], flat[:, 9], flat[:, 10:]
        up, _, values = _powers(1 << 16)
        ids, found = docs[:, 0], np.zeros(len(docs), np.uint64)
        text = np.zeros(len(docs), np.uint64)
        for at in range(self.length):
            text += values[around[:, at]] * up[at]
        for start in range(self.before + 1):
            back = self.before - start
            own = np.flatnonzero((left >= back) & (right >= self.length - back))
            keys = mix(text[own] ^ hashes[own])
            order = np.argsort(keys)
            if len(own):
                first = np.flatnonzero(np.append(True, np.diff(keys[order]) != 0))
                sizes = np.diff(np.append(first, len(order)))
                sorted_ids = ids[own[order]]
                least = np.repeat(np.minimum.reduceat(sorted_ids, first), sizes)
                later = np.flatnonzero(sorted_ids > least)
                if len(later):
                    # the place of the smallest id of each group, to compare bytes with
                    holder = np.flatnonzero(sorted_ids == least)
                    holder = holder[np.searchsorted(holder, np.repeat(first, sizes)[later])]
                    a, b = own[order[later]], own[order[holder]]
                    same = np.ones(len(a), bool)
                    for part in range(0, len(a), PORTION):
                        span = slice(part, part + PORTION)
                        same[span] = (around[a[span], start : start + self.length] == around[b[span], start : start + self.length]).all(axis=1)
                    found[a[same]] |= np.uint64(1 << back)
            if start < self.before:
                text += values[around[:, start + self.length]] * up[start + self.length] - values[around[:, start]] * up[start]
        kept = np.flatnonzero(found)
        return pa.Table.from_batches([packed(homes(docs[kept], self.buckets), docs[kept], places[kept], found[kept])])

    def cut(self, texts: pa.Table, entries: pa.Table) -> pa.Table:
        """Step 4: what is left of each text."""
        docs, places, found = unpacked(entries, np.uint64)
        data, bounds = text_bytes(texts["text"].combine_chunks())
        rows = self.located(texts, docs)[0] if len(docs) else np.zeros(0, np.int64)
        starts = np.zeros(len(data), bool)
        at = bounds[rows] + places
        for back in range(self.before + 1):
            starts[at[(found >> np.uint64(back)) & np.uint64(1) == 1] - back] = True
        starts = np.flatnonzero(starts)
        removed = covered(len(data), starts, starts + self.length)
        sizes = np.diff(bounds)
        opening = removed.copy()
        opening[1:] &= ~removed[:-1]
        first = bounds[:-1][sizes > 0]
        opening[first] = removed[first]
        kept = [data[a:b][~removed[a:b]].tobytes() for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
        return pa.table({
            "key": texts["key"],
            "first": texts["id"],
            "n_bytes": sizes,
            "n_removed": row_sums(removed, bounds),
            "n_spans": row_sums(opening, bounds),
            "kept_sha256": [hashlib.sha256(x).hexdigest() for x in kept],
            "kept": pa.array(kept, pa.binary()),
        })


def unpacked_rows(table: pa.Table, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Like ``unpacked``, with ``width`` bytes as the value of each entry."""
    docs, places, _ = unpacked(table.set_column(4, "values", pa.array([zstandard.compress(b"")] * len(table), pa.binary())), np.uint8)
    return docs, places, np.concatenate([byte_rows(x.as_py(), width) for x in table["values"]])


def remove_shared_strings(
    spark: SparkSession, docs: DataFrame, length: int = LENGTH, gram: int = GRAM, with_text: bool = True
) -> DataFrame:
    """One row per document with what is left of its text after removal.

    Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (removed runs),
    ``kept_sha256`` and, if asked for, the ``kept`` bytes, which may begin or end
    inside a character.  A null text is empty.  Rows that share an id never
    remove from each other; rows without an id come after all others.
    ``length - gram`` must be below 64.
    """
    share_code(spark)
    text = F.coalesce("text", F.lit(""))
    texts = docs.select("doc_id", row_id().alias("id"), text.alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(size // BUCKET_BYTES + 1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    steps = Strings(length, gram, buckets)
    texts = texts.select("doc_id", "id", F.xxhash64("text").alias("digest"), F.unhex(F.sha2("text", 256)).alias("key"), "text")

    def shared(table: pa.Table) -> pa.Table:
        return steps.shared(table)

    def surroundings(table: pa.Table, entries: pa.Table) -> pa.Table:
        return steps.surroundings(table, entries)

    def ranked(table: pa.Table) -> pa.Table:
        return steps.ranked(table)

    def cut(table: pa.Table, entries: pa.Table) -> pa.Table:
        made = steps.cut(table, entries)
        return made if with_text else made.drop(["kept"])

    distinct = distinct_texts(texts, steps.buckets)
    by_home = distinct.groupBy("bucket")
    samples = distinct.select("id", "digest", "text").mapInArrow(steps.sample, PACKED)
    entries = samples.groupBy("bucket").applyInArrow(shared, PACKED)
    around = by_home.cogroup(entries.groupBy("bucket")).applyInArrow(surroundings, PACKED)
    found = around.groupBy("bucket").applyInArrow(ranked, PACKED)
    fields = "key binary, first long, n_bytes long, n_removed long, n_spans long, kept_sha256 string" + ", kept binary" * with_text
    left = by_home.cogroup(found.groupBy("bucket")).applyInArrow(cut, fields)
    gone = (F.col("id") > F.col("first")) & (F.col("n_bytes") >= length)
    whole = {"n_removed": F.col("n_bytes"), "n_spans": F.lit(1), "kept_sha256": F.lit(hashlib.sha256(b"").hexdigest())}
    if with_text:
        whole["kept"] = F.lit(b"")
    outcome = [F.when(gone, value).otherwise(F.col(name)).alias(name) for name, value in whole.items()]
    return texts.select("doc_id", "id", "key").join(left, "key").select("doc_id", "n_bytes", *outcome)
