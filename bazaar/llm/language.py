"""The language of texts, by the nearest of several centroids per language.

A text is a vector of byte n-grams: one, two and three bytes of its letters and
of the blanks between them, hashed to ``BUCKETS`` places, weighted by TF-IDF and
brought to length one.  The documents of each language fall into clusters (prose,
lists, shouting), so each language has several centroids, found by spherical
k-means.  A text takes the language of the centroid with the largest cosine, and
is marked as far off if it lies beyond nearly all that the centroid was made from.

Document frequencies are counted over all documents with a known language.  The
centroids are fitted on up to ``SAMPLE`` documents per language, those with the
least hash of their id.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bazaar.llm.columns import pieces, share_code
from bazaar.llm.word_arrays import LOWER_CASE, byte_set, text_bytes

BUCKETS = 1 << 12
#: Documents per language that the centroids are fitted on, at most; at least about half as many, if there are.
SAMPLE = 2000
CENTROIDS = 4
ROUNDS = 12
#: Share of a centroid's own documents that lie within its reach.
WITHIN = 0.995
UNKNOWN = "und"
ROWS_AT_ONCE, BYTES_AT_ONCE = 512, 1 << 20
LETTERS = byte_set([*range(65, 91), *range(97, 123), *range(128, 256)])


def gram_counts(texts: pa.Array) -> np.ndarray:
    """How often each text has the n-grams of each bucket: a row per text."""
    data, bounds = text_bytes(texts)
    row = np.repeat(np.arange(len(texts), dtype=np.int32), np.diff(bounds))
    letter = LETTERS[data]
    # a letter and one blank after it, whatever else stands there
    keep = letter.copy()
    keep[1:] |= letter[:-1] & (row[1:] == row[:-1])
    data, row = np.where(letter, LOWER_CASE[data], np.uint8(32))[keep], row[keep]
    counts = np.zeros(len(texts) * BUCKETS, np.int64)
    for start in range(0, len(data), BYTES_AT_ONCE):
        part, owner = data[start : start + BYTES_AT_ONCE + 2].astype(np.uint32), row[start : start + BYTES_AT_ONCE + 2]
        for size in (1, 2, 3):
            length = min(BYTES_AT_ONCE, len(part) - size + 1)
            code = np.zeros(max(0, length), np.uint32)
            for step in range(size):
                code = code << np.uint32(8) | part[step : step + len(code)]
            if size > 1:
                code = (code * np.uint32(2654435761)) >> np.uint32(33 - BUCKETS.bit_length())
            within = owner[: len(code)] == owner[size - 1 : size - 1 + len(code)]
            counts += np.bincount(owner[: len(code)][within] * np.int64(BUCKETS) + code[within], minlength=len(counts))
    return counts.reshape(len(texts), BUCKETS)


def vectors(texts: pa.Array, idf: np.ndarray) -> np.ndarray:
    """TF-IDF vectors of length one; a text without letters has a zero vector."""
    weighted = np.log1p(gram_counts(texts).astype(np.float32)) * idf
    return weighted / np.maximum(np.linalg.norm(weighted, axis=1, keepdims=True), np.float32(1e-9))


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for piece in pieces(batch, "text"):
            for start in range(0, len(piece), ROWS_AT_ONCE):
                yield piece.slice(start, ROWS_AT_ONCE)


def _document_frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts that hold each bucket, summed over a task; place -1 has the number of texts."""
    held, rows = np.zeros(BUCKETS, np.int64), 0
    for piece in _slices(batches):
        held += (gram_counts(piece["text"]) > 0).sum(axis=0)
        rows += len(piece)
    places = np.append(np.flatnonzero(held), -1)
    yield pa.RecordBatch.from_pydict({"place": places, "n": np.append(held[places[:-1]], rows)})


def _sample_vectors(idf, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for piece in _slices(batches):
        made = vectors(piece["text"], idf.value)
        yield pa.RecordBatch.from_pydict({"lang": piece["lang"], "place": piece["place"], "vector": pa.array([v.tobytes() for v in made], pa.binary())})


def cluster(points: np.ndarray, centroids: int = CENTROIDS, rounds: int = ROUNDS) -> tuple[np.ndarray, np.ndarray]:
    """Centroids of unit vectors by spherical k-means, and the least cosine within the reach of each.

    Starts from the mean and then takes the point farthest from those chosen, so
    that one set of points always gives one result.
    """
    chosen = points.mean(axis=0, keepdims=True)
    while len(chosen) < min(centroids, len(points)):
        nearest = (points @ chosen.T).max(axis=1)
        chosen = np.concatenate([chosen, points[[nearest.argmin()]]])
    for _ in range(rounds):
        owner = (points @ chosen.T).argmax(axis=1)
        for i in range(len(chosen)):
            if (owner == i).any():
                chosen[i] = points[owner == i].mean(axis=0)
        chosen /= np.maximum(np.linalg.norm(chosen, axis=1, keepdims=True), np.float32(1e-9))
    near = points @ chosen.T
    owner = near.argmax(axis=1)
    used = np.flatnonzero(np.bincount(owner, minlength=len(chosen)))
    return chosen[used], np.array([np.quantile(near[owner == i, i], 1 - WITHIN) for i in used], np.float32)


def _cluster_language(table: pa.Table) -> pa.Table:
    table = table.sort_by("place")
    points = np.frombuffer(b"".join(table["vector"].to_pylist()), np.float32).reshape(-1, BUCKETS)
    centroids, reach = cluster(points)
    rows = {"lang": [table["lang"][0].as_py()] * len(reach), "centroid": [c.tobytes() for c in centroids], "reach": reach}
    return pa.table(rows, schema=pa.schema([("lang", pa.string()), ("centroid", pa.binary()), ("reach", pa.float32())]))


@dataclass(frozen=True)
class Model:
    """``langs[i]`` is the language of row ``i`` of ``centroids``; ``reach`` is the least cosine of its own texts."""

    idf: np.ndarray
    langs: list[str]
    centroids: np.ndarray
    reach: np.ndarray


def fit(spark: SparkSession, labelled: DataFrame, sample: int = SAMPLE) -> Model:
    """Learn from the ``doc_id``, ``text`` and ``lang`` of ``labelled``; rows without text, letters or language are left out.

    What reaches the driver is the model: a few vectors for each language.
    """
    share_code(spark)
    labelled = labelled.select("doc_id", "text", "lang").where(r"lang is not null and text rlike '\\p{L}'")
    counts = labelled.select("text").mapInArrow(_document_frequencies, "place long, n long").groupBy("place").agg(F.sum("n").alias("n"))
    held = {row.place: row.n for row in counts.collect()}
    rows, found = held.pop(-1, 0), np.zeros(BUCKETS, np.float64)
    found[list(held)] = list(held.values())
    idf = np.log((1 + rows) / (1 + found)).astype(np.float32) + np.float32(0.1)
    # places are even over 63 bits: half of them have 63 digits, a quarter 62, and so on
    place = F.shiftrightunsigned(F.xxhash64("doc_id"), 1)
    labelled = labelled.withColumns({"place": place, "digits": F.length(F.bin(place))})
    sizes = labelled.groupBy("lang", "digits").agg(F.count(F.lit(1)).alias("n"))
    up_to = F.sum("n").over(Window.partitionBy("lang").orderBy("digits"))
    # one row per language, so it is small enough to go to every task, and the texts needn't be shuffled
    most = F.broadcast(sizes.withColumn("held", up_to).where(F.col("held") <= sample).groupBy("lang").agg(F.max("digits").alias("most")))
    texts = labelled.join(most, "lang").where("digits <= most").select("lang", "place", "text")
    shared = spark.sparkContext.broadcast(idf)
    points = texts.mapInArrow(partial(_sample_vectors, shared), "lang string, place long, vector binary")
    fitted = points.groupBy("lang").applyInArrow(_cluster_language, "lang string, centroid binary, reach float").orderBy("lang", "centroid").collect()
    centroids = np.frombuffer(b"".join(bytes(r.centroid) for r in fitted), np.float32).reshape(-1, BUCKETS)
    return Model(idf, [r.lang for r in fitted], centroids, np.array([r.reach for r in fitted], np.float32))


def _predict(held, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    model = held.value
    for piece in _slices(batches):
        cosines = vectors(piece["text"], model.idf) @ model.centroids.T
        best = cosines.argmax(axis=1)
        score = cosines[np.arange(len(piece)), best]
        judged = piece["has_letters"].to_numpy(zero_copy_only=False).astype(bool)
        yield pa.RecordBatch.from_pydict({
            "doc_id": piece["doc_id"],
            "lang_pred": pa.array([model.langs[i] if known else UNKNOWN for i, known in zip(best, judged, strict=True)], pa.string()),
            "score": np.where(judged, np.clip(score, 0, 1), 0).astype(np.float64),
            "far_off": pa.array(~judged | (score < model.reach[best])),
        })


def identify(docs: DataFrame, model: Model) -> DataFrame:
    """``doc_id``, ``lang_pred``, its cosine as ``score`` and ``far_off`` for each row of ``docs`` (``doc_id``, ``text``).

    ``far_off`` marks texts beyond the reach of the nearest centroid: most are in
    no known language or hardly text at all.  A null text, one without letters and
    every text under a model that learned nothing is ``und``, with score 0.  Equal
    cosines go to the first language by name.
    """
    spark = docs.sparkSession
    share_code(spark)
    letters = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    if not model.langs:
        return docs.select("doc_id", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"), F.lit(True).alias("far_off"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.select("doc_id", "text", letters.alias("has_letters"))
    return rows.mapInArrow(partial(_predict, spark.sparkContext.broadcast(model)), f"doc_id {kind}, lang_pred string, score double, far_off boolean")
