"""Ranked search against scores worked out one by one."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

from bazaar.llm import ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def terms_of(text):
    return TERM.findall((text or "").translate(LOWER))


def expected(docs, items, best):
    held = [(doc_id, Counter(terms_of(text))) for doc_id, text in docs]
    held = [(doc_id, counts, sum(counts.values())) for doc_id, counts in held if counts]
    n_docs, n_terms = len(held), sum(n for _, _, n in held)
    df = Counter(term for _, counts, _ in held for term in counts)
    rows = []
    for item_id in {item_id for item_id, _ in items}:
        terms = {term for other, text in items if other == item_id for term in terms_of(text)}
        scores = []
        for doc_id, counts, n in held:
            m = 100 - 50 + (50 * n * n_docs) // n_terms
            score = 0
            for term in terms & set(counts):
                weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[term] + 1)))
                score += weight * ((1_000_000_000 * counts[term]) // (1000 * counts[term] + 20 * m))
            if score > 0:
                scores.append((-score, doc_id is None, doc_id or 0, doc_id))
        rows += [(item_id, rank, doc_id, -score) for rank, (score, _, _, doc_id) in enumerate(sorted(scores)[:best], 1)]
    return sorted(rows, key=str)


def test_ranks_and_scores_are_exact(spark, monkeypatch):
    draw = random.Random(5)
    words = [f"w{i}" for i in range(60)] + ["Été", "日本語", "THE", "the", "x-y", "a_b"]
    text = lambda most: " ".join(draw.choices(words, weights=range(len(words), 0, -1), k=draw.randrange(most)))
    docs = [(i, text(40)) for i in range(300)] + [(i, "same text again w1 w2") for i in range(300, 330)]
    docs += [(330, None), (331, ""), (332, "..."), (None, "w1 w2 w59"), (333, "w3 " * 5000), (7, "w1 twice 7")]
    items = [(1, text(20)), (2, "same text AGAIN"), (3, None), (4, "unknown"), (5, "w1"), (5, "w2 w2"), (None, "the w59")]
    table = spark.createDataFrame([(*row, "x") for row in docs], "doc_id long, text string, terms string").repartition(5)
    asked = spark.createDataFrame(items, "item_id int, text string")
    for block_bytes, terms, documents in ((ranked_search.BLOCK_BYTES, 512, 4096), (200, 7, 10)):
        monkeypatch.setattr(ranked_search, "TILE_TERMS", terms)
        monkeypatch.setattr(ranked_search, "TILE_DOCUMENTS", documents)
        found = ranked_search.rank_documents(spark, table, asked, best=12, block_bytes=block_bytes).collect()
        assert sorted(map(tuple, found), key=str) == expected(docs, items, 12)
    assert ranked_search.rank_documents(spark, table.where("false"), asked).count() == 0
    assert ranked_search.rank_documents(spark, table, asked.where("false")).count() == 0


def test_tiles_are_narrow_enough_for_exact_sums():
    import numpy as np

    size = 3000
    queries = ranked_search.Queries([0], np.arange(size, dtype=np.uint64), np.stack([np.zeros(size, np.int64), np.arange(size)], axis=1))
    heavy = ranked_search.Statistics(10, 100, np.full(size, 1 << 30, np.int64))
    scorer = ranked_search.Scorer(queries, heavy, 5)
    assert all(ones.shape[1] * (1 << 30) * ranked_search.MOST_IMPACT < 1 << 53 for _, _, ones in scorer.tiles)
