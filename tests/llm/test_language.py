"""Language identification: n-gram counts one by one, held-out accuracy and odd rows."""

from __future__ import annotations

import os
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from bazaar.llm import language

TEXTS = ["Ab, c!  é", "", None, "...", "aaaa", "x" * 3000, "1 a 2"]


def grams_one_by_one(text):
    """Runs of other characters count as one blank, if a letter stands before or after them."""
    data = re.sub(rb"([A-Za-z\x80-\xff])[^A-Za-z\x80-\xff]+(?=[A-Za-z\x80-\xff]|\Z)", rb"\1 ", (text or "").encode()).lower()
    data = re.sub(rb"\A[^a-z\x80-\xff]+\Z", b"", data)
    return sum(max(0, len(data) - size + 1) for size in (1, 2, 3)), set(data)


def test_grams_stay_within_their_text(monkeypatch):
    whole = language.gram_counts(pa.array(TEXTS))
    monkeypatch.setattr(language, "BYTES_AT_ONCE", 5)
    assert (whole == language.gram_counts(pa.array(TEXTS))).all()
    counts = language.gram_counts(pa.array(TEXTS))
    alone = np.concatenate([language.gram_counts(pa.array([text], pa.string())) for text in TEXTS])
    assert (counts == alone).all()
    for text, row in zip(TEXTS[:6], counts, strict=False):
        total, bytes_used = grams_one_by_one(text)
        assert row.sum() == total and set(np.flatnonzero(row)) >= bytes_used
    lengths = np.linalg.norm(language.vectors(pa.array(TEXTS), np.ones(language.BUCKETS, np.float32)), axis=1)
    assert np.allclose(lengths, [1, 0, 0, 0, 1, 1, 1])


def test_centroids_hold_separate_clusters():
    points = np.repeat(np.eye(8, dtype=np.float32)[:3], 5, axis=0)
    centroids, reach = language.cluster(points, 3)
    assert sorted(map(tuple, centroids)) == sorted(map(tuple, np.eye(8)[:3])) and np.allclose(reach, 1)


@pytest.fixture(scope="module")
def known(spark):
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet"))
    return docs.withColumn("score", F.lit("own")).withColumn("held", F.crc32(F.col("doc_id").cast("string")) % 3 == 1)


def test_held_out_documents_are_told_apart(spark, known):
    model = language.fit(spark, known.where("not held"))
    found = language.identify(known.where("held"), model).join(known.select("doc_id", "lang"), "doc_id").collect()
    assert len(found) > 300 and sum(r.lang == r.lang_pred for r in found) > 0.97 * len(found)
    assert all(0 <= r.score <= 1 for r in found) and sum(r.far_off for r in found) < 0.1 * len(found)
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 !?"), (None, "日本語"), (4, "the " * 50000)], "doc_id long, text string")
    rows = {r.doc_id: r for r in language.identify(odd, model).collect()}
    assert [rows[i].lang_pred for i in (1, 2, 3)] == ["und"] * 3 and rows[1].score == 0
    assert rows[None].lang_pred in set(model.langs) and rows[None].far_off and rows[4].lang_pred == "en"
    again = language.fit(spark, known.where("not held").repartition(7))
    assert again.langs == model.langs and np.array_equal(again.centroids, model.centroids)


def test_nothing_learned_is_unknown(spark, known):
    model = language.fit(spark, known.where("false"))
    assert {r.lang_pred for r in language.identify(known.limit(3), model).collect()} == {"und"}
    assert language.identify(known.where("false"), model).count() == 0
