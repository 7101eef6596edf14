"""The best documents for each of a set of queries, by exact BM25-like integer scores.

The terms of the queries form a compact vocabulary.  One pass over the documents
counts the vocabulary's terms in each, and from these counts come the statistics
of the whole corpus.  Scores are then dense matrix products: a tile of queries by
terms, holding ones and zeros, times a tile of terms by documents, holding what a
term adds to a document's score.  Both are float64, which BLAS multiplies fast and
which holds integers exactly up to 2^53; a tile has so few terms that no sum can
reach that bound, and the sums of tiles are added as 64-bit integers.

Each task keeps the best documents per query, ties included by id, so what is
shuffled does not depend on the number of documents that match.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bazaar.llm.columns import pieces, share_code
from bazaar.llm.decontaminate import WORD_BYTES
from bazaar.llm.word_arrays import LOWER_CASE, span_hashes, text_bytes, word_bounds
from bazaar.session import ensure_checkpoint_dir

BEST = 50
#: Queries are worked on in blocks of so much text.
BLOCK_BYTES = 8 << 20
TILE_TERMS, TILE_DOCUMENTS, TILE_CELLS = 512, 4096, 1 << 22
EXACT = 1 << 53
#: No term adds more than its weight times this.
MOST_IMPACT = 1_000_000
#: Stands for a document without an id, which comes after all others.
NO_ID = (1 << 63) - 1


def text_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all terms of the texts, and where each text's terms start (one bound more than texts)."""
    data, bounds = text_bytes(texts)
    data = LOWER_CASE[data]
    starts, ends = word_bounds(data, bounds, WORD_BYTES)
    return span_hashes(data, starts, ends), np.searchsorted(starts, bounds)


@dataclass(frozen=True)
class Queries:
    """Queries by their terms: ``vocabulary`` holds sorted hashes, ``pairs`` a (query, term) row for each term of a query."""

    ids: list
    vocabulary: np.ndarray
    pairs: np.ndarray

    @classmethod
    def of(cls, ids: list, texts: pa.Array) -> Queries:
        """Texts with one id are one query."""
        hashes, firsts = text_terms(texts)
        named = {name: i for i, name in enumerate(dict.fromkeys(ids))}
        owner = np.repeat(np.array([named[name] for name in ids], np.int64), np.diff(firsts))
        vocabulary, term = np.unique(hashes, return_inverse=True)
        return cls(list(named), vocabulary, np.unique(np.stack([owner, term], axis=1), axis=0))


def count_terms(vocabulary: np.ndarray, texts: pa.Array) -> dict[str, pa.Array]:
    """``n`` terms of each text, and the places in the vocabulary and counts of those that it holds."""
    hashes, firsts = text_terms(texts)
    n, rows = np.diff(firsts), np.repeat(np.arange(len(texts)), np.diff(firsts))
    if not len(vocabulary):
        hashes = hashes[:0]
    at = np.minimum(np.searchsorted(vocabulary, hashes), max(0, len(vocabulary) - 1))
    known = vocabulary[at] == hashes
    found, counts = np.unique(rows[: len(at)][known] * len(vocabulary) + at[known], return_counts=True)
    cuts = pa.array(np.searchsorted(found, np.arange(len(texts) + 1) * len(vocabulary)), pa.int32())
    terms = found % len(vocabulary) if len(vocabulary) else found
    return {
        "n": pa.array(n, pa.int64()),
        "terms": pa.ListArray.from_arrays(cuts, pa.array(terms, pa.int32())),
        "counts": pa.ListArray.from_arrays(cuts, pa.array(counts, pa.int64())),
    }


def _counted(docs: DataFrame, queries: Queries) -> DataFrame:
    vocabulary = docs.sparkSession.sparkContext.broadcast(queries.vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, "text"):
                yield pa.RecordBatch.from_pydict({"doc_id": piece["doc_id"], **count_terms(vocabulary.value, piece["text"])})

    share_code(docs.sparkSession)
    rows = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id"), "text")
    return rows.mapInArrow(run, "doc_id long, n long, terms array<int>, counts array<long>")


@dataclass(frozen=True)
class Statistics:
    """Documents with a term, all terms of the corpus, and the weight of each term of the vocabulary."""

    documents: int
    terms: int
    weights: np.ndarray


def gather_statistics(counted: DataFrame, size: int) -> Statistics:
    """What scores need to know of the whole corpus; no more than a vocabulary of numbers reaches the driver."""
    documents, terms = counted.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    held = np.zeros(size, np.int64)
    found = counted.select(F.explode("terms").alias("term")).groupBy("term").count().toArrow()
    held[found["term"].to_numpy()] = found["count"].to_numpy()
    weights = [math.floor(1000 * math.log((2 * documents + 2) / (2 * df + 1))) for df in held.tolist()]
    return Statistics(documents, terms, np.array(weights, np.int64))


class Scorer:
    """Scores tiles of documents and keeps the best ones of each query."""

    def __init__(self, queries: Queries, statistics: Statistics, best: int):
        self.queries, self.statistics, self.best = queries, statistics, best
        self.size = len(queries.vocabulary)
        self.found = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(queries.ids)
        # terms of one query stand side by side, so that a tile concerns few queries
        first = np.full(self.size, len(queries.ids))
        np.minimum.at(first, queries.pairs[:, 1], queries.pairs[:, 0])
        self.place = np.empty(self.size, np.int64)
        self.place[np.argsort(first, kind="stable")] = np.arange(self.size)
        most = max(1, int(statistics.weights.max(initial=1))) * MOST_IMPACT
        width = max(1, min(TILE_TERMS, (EXACT - 1) // most))
        self.tiles = []
        owner, column = queries.pairs[:, 0], self.place[queries.pairs[:, 1]]
        for low in range(0, self.size, width):
            inside = (column >= low) & (column < low + width)
            rows, row = np.unique(owner[inside], return_inverse=True)
            ones = np.zeros((len(rows), min(width, self.size - low)))
            ones[row, column[inside] - low] = 1
            self.tiles.append((low, rows, ones))

    def add(self, ids: np.ndarray, lengths: np.ndarray, document: np.ndarray, terms: np.ndarray, counts: np.ndarray) -> None:
        """Score documents, given a (document, term, count) entry for each vocabulary term that they hold."""
        norm = 50 + (50 * lengths * self.statistics.documents) // self.statistics.terms
        impact = self.statistics.weights[terms] * ((1_000_000_000 * counts) // (1000 * counts + 20 * norm[document]))
        column = self.place[terms]
        order = np.argsort(column, kind="stable")
        column, document, impact = column[order], document[order], impact[order]
        scores = np.zeros((len(self.queries.ids), len(ids)), np.int64)
        for low, rows, ones in self.tiles:
            a, b = np.searchsorted(column, [low, low + ones.shape[1]])
            if a < b:
                dense = np.zeros((ones.shape[1], len(ids)))
                dense[column[a:b] - low, document[a:b]] = impact[a:b]
                scores[rows] += (ones @ dense).astype(np.int64)
        for query, row in enumerate(scores):
            self.keep(query, ids, row)

    def keep(self, query: int, ids: np.ndarray, scores: np.ndarray) -> None:
        old_ids, old_scores = self.found[query]
        least = old_scores[-1] if len(old_scores) == self.best else 1
        new = np.flatnonzero(scores >= least)
        if len(new) > self.best:
            bound = np.partition(scores[new], len(new) - self.best)[len(new) - self.best]
            new = new[scores[new] >= bound]
        if len(new):
            ids, scores = np.concatenate([old_ids, ids[new]]), np.concatenate([old_scores, scores[new]])
            order = np.lexsort((ids, -scores))[: self.best]
            self.found[query] = ids[order], scores[order]


def _scored(counted: DataFrame, queries: Queries, statistics: Statistics, best: int) -> DataFrame:
    held = counted.sparkSession.sparkContext.broadcast((queries, statistics))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = Scorer(*held.value, best)
        rows = min(TILE_DOCUMENTS, max(1, TILE_CELLS // max(1, len(held.value[0].ids))))
        for batch in batches:
            for start in range(0, batch.num_rows, rows):
                tile = batch.slice(start, rows)
                terms, counts = tile["terms"], tile["counts"]
                document = np.repeat(np.arange(len(tile)), np.diff(terms.offsets.to_numpy()))
                scorer.add(tile["doc_id"].to_numpy(), tile["n"].to_numpy(), document, terms.flatten().to_numpy(), counts.flatten().to_numpy())
        for query, (ids, scores) in enumerate(scorer.found):
            if len(ids):
                yield pa.RecordBatch.from_pydict({"query": pa.array([query] * len(ids), pa.int32()), "doc_id": ids, "score": scores})

    return counted.where("n > 0").mapInArrow(run, "query int, doc_id long, score long")


def rank_documents(spark: SparkSession, docs: DataFrame, items: DataFrame, best: int = BEST, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """The ``best`` documents of ``docs`` for each item: ``item_id``, ``rank`` from 1, ``doc_id`` and ``score``.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and ``text``;
    other columns are ignored.  Terms are runs of letters, digits and characters
    beyond ASCII, with A-Z in lower case; a null text has none.  Equal scores are
    ranked by ``doc_id``, nulls last; documents that share no term with an item
    are left out.  Rows of one ``item_id`` are one item.  Items are worked on in
    blocks of ``block_bytes``, each of which reads the documents once.
    """
    ensure_checkpoint_dir(spark)
    items = items.select("item_id", F.coalesce("text", F.lit("")).alias("text"))
    size = items.agg(F.sum(F.octet_length("text") + 64)).first()[0] or 0
    blocks = -(-size // block_bytes) or 1
    ranked = None
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).toArrow()
        queries = Queries.of(part["item_id"].to_pylist(), part["text"].combine_chunks())
        counted = _counted(docs, queries).checkpoint()
        found = _scored(counted, queries, gather_statistics(counted, len(queries.vocabulary)), best)
        order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
        top = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
        names = spark.createDataFrame(list(enumerate(queries.ids)), f"query int, item_id {items.schema['item_id'].dataType.simpleString()}")
        rows = top.join(F.broadcast(names), "query").select("item_id", "rank", F.nullif("doc_id", F.lit(NO_ID)).alias("doc_id"), "score")
        ranked = rows if ranked is None else ranked.union(rows)
    return ranked
