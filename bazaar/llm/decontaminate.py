"""Benchmark decontamination by winnowing.

A passage counts as leaked when ``WINDOW`` words in a row of a benchmark item
also stand in a document (an item of fewer words counts as a whole).  Words
are runs of letters, digits and all characters beyond ASCII, with A-Z in lower
case.

Both sides keep only the smallest hash of each ``WINDOW - GRAM + 1`` grams of
``GRAM`` words in a row.  Two equal windows have equal grams and so keep the
same one: looking up the kept grams finds every shared window.  Each hit is
then extended to all windows around it, which are compared word by word.

Items are read in blocks of bounded size; each block is sent to all tasks and
the documents pass it without a shuffle.
"""

from __future__ import annotations

from collections import defaultdict
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.llm.columns import annotate, keep_where
from bazaar.llm.word_arrays import (
    LOWER_CASE,
    byte_set,
    covered,
    row_sums,
    run_hashes,
    span_hashes,
    text_bytes,
    window_minima,
    word_bounds,
)
from bazaar.session import ensure_checkpoint_dir

WINDOW = 10
GRAM = 5
BLOCK_BYTES = 32 << 20

WORD_BYTES = byte_set([*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)])
HITS = "n_words long, n_hit long, hit_words array<int>, item_ids array<string>"


class Passages:
    """The windows of a block of benchmark items, found by their kept grams."""

    def __init__(self, ids: list[str], texts: pa.Array, window: int = WINDOW, gram: int = GRAM):
        self.window, self.gram = window, gram
        self.items: dict[int, dict[bytes, set[str]]] = defaultdict(lambda: defaultdict(set))
        data, bounds = text_bytes(texts)
        data = LOWER_CASE[data]
        starts, ends = word_bounds(data, bounds, WORD_BYTES)
        hashes, firsts = span_hashes(data, starts, ends), np.searchsorted(starts, bounds)
        kept, full, short = [], [], defaultdict(list)
        for item, first, last in zip(ids, firsts[:-1], firsts[1:], strict=True):
            length = min(window, last - first)
            if not length:
                continue
            words = [data[s:e].tobytes() for s, e in zip(starts[first:last], ends[first:last], strict=True)]
            for at in range(len(words) - length + 1):
                self.items[length][b" ".join(words[at : at + length])].add(item)
            whole = run_hashes(hashes[first:last], length)
            if length == window:
                grams = run_hashes(hashes[first:last], gram)
                kept.append(grams[window_minima(grams, window - gram + 1)])
                full.append(whole)
            else:
                short[length].append(whole)
        self.items = {length: dict(windows) for length, windows in self.items.items()}
        self.kept = np.unique(np.concatenate(kept)) if kept else np.zeros(0, np.uint64)
        self.whole = {length: np.unique(np.concatenate(found)) for length, found in short.items()}
        if full:
            self.whole[window] = np.unique(np.concatenate(full))

    def starts(self, hashes: np.ndarray, length: int) -> np.ndarray:
        """Places where a window of ``length`` words may begin."""
        at = np.arange(max(0, len(hashes) - length + 1))
        if length == self.window:
            grams = run_hashes(hashes, self.gram)
            reach = self.window - self.gram + 1
            kept = np.flatnonzero(window_minima(grams, reach))
            kept = kept[_among(grams[kept], self.kept)]
            at = np.unique((kept[:, None] - np.arange(reach)).ravel())
            at = at[(at >= 0) & (at <= len(hashes) - length)]
        return at[_among(run_hashes(hashes, length, at), self.whole[length])]


def _among(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    if not len(known):
        return np.zeros(len(values), bool)
    return known[np.minimum(np.searchsorted(known, values), len(known) - 1)] == values


def find_passages(passages: Passages, piece: pa.RecordBatch) -> dict[str, list]:
    """Words of each text that a window holds, joined with those of earlier blocks."""
    data, bounds = text_bytes(piece.column("text"))
    data = LOWER_CASE[data]
    starts, ends = word_bounds(data, bounds, WORD_BYTES)
    hashes, firsts = span_hashes(data, starts, ends), np.searchsorted(starts, bounds)
    items: list[set[str]] = [set() for _ in range(len(piece))]
    begins, finishes = [], []
    if "hit_words" in piece.schema.names:
        for row, (hit, known) in enumerate(zip(piece["hit_words"].to_pylist(), piece["item_ids"].to_pylist(), strict=True)):
            items[row].update(known)
            begins += [firsts[row] + word for word in hit]
            finishes += [firsts[row] + word + 1 for word in hit]
    for length, windows in passages.items.items():
        at = passages.starts(hashes, length)
        rows = np.searchsorted(firsts, at, side="right") - 1
        within = at + length <= firsts[rows + 1]
        for place, row in zip(at[within].tolist(), rows[within].tolist(), strict=True):
            span = zip(starts[place : place + length], ends[place : place + length], strict=True)
            if known := windows.get(b" ".join([data[s:e].tobytes() for s, e in span])):
                items[row] |= known
                begins.append(place)
                finishes.append(place + length)
    hit = covered(len(starts), np.array(begins, np.int64), np.array(finishes, np.int64))
    places = np.flatnonzero(hit)
    cuts = np.searchsorted(places, firsts)
    return {
        "n_words": np.diff(firsts).tolist(),
        "n_hit": row_sums(hit, firsts).tolist(),
        "hit_words": [places[a:b] - first for a, b, first in zip(cuts[:-1], cuts[1:], firsts[:-1], strict=True)],
        "item_ids": [sorted(found) for found in items],
    }


def mark_leaks(
    spark: SparkSession, docs: DataFrame, items: DataFrame, window: int = WINDOW, gram: int = GRAM, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """``docs`` with the benchmark passages that each text holds.

    Added columns: ``n_words``, ``n_hit`` (words inside a shared window),
    ``hit_words`` (their places) and ``item_ids`` (sorted, as text).  Columns of
    these names are replaced.  A null text has no words; an item without an id
    is named by the empty text; with no items nothing is hit.
    """
    items = items.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"), F.coalesce("text", F.lit("")).alias("text"))
    size = items.agg(F.sum(F.octet_length("text") + 64)).first()[0] or 0
    blocks = -(-size // block_bytes) or 1
    docs = docs.drop("n_words", "n_hit", "hit_words", "item_ids")
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block) if blocks > 1 else items
        rows = part.toArrow()
        passages = Passages(rows["item_id"].to_pylist(), rows["text"].combine_chunks(), window, gram)
        held = spark.sparkContext.broadcast(passages)
        docs = annotate(docs, HITS, partial(_with_held, held))
        if blocks > 1:
            ensure_checkpoint_dir(spark)
            docs = docs.checkpoint()
    return docs


def _with_held(held, piece: pa.RecordBatch) -> dict[str, list]:
    return find_passages(held.value, piece)


def leak_report(marked: DataFrame) -> DataFrame:
    """One row per document: its words, hit words and a digest of the items found in it."""
    return marked.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "item_ids"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def without_leaks(spark: SparkSession, docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents that hold no benchmark passage, with the columns of ``docs``."""
    return keep_where(docs, lambda rows: mark_leaks(spark, rows, items), "n_hit = 0")
