"""Review answer times per month on a few rows worked out by hand.

All rows are made up for the test: a review exported three times, a score
that does not parse, an unanswered review and an unreadable creation time.
"""

from __future__ import annotations

import datetime as dt

from bazaar.operators import staging
from bazaar.operators.operations import review_response_monthly
from bazaar.sources.registry import RAW_COLUMNS


def _raw(spark, table, rows):
    columns = RAW_COLUMNS[table]
    return spark.createDataFrame([tuple(r.get(c) for c in columns) for r in rows], ", ".join(f"{c} string" for c in columns))


def _review(review_id, order_id, score, created, answered):
    return {"review_id": review_id, "order_id": order_id, "review_score": score,
            "review_creation_date": created, "review_answer_timestamp": answered}


def test_each_review_counts_once(spark):
    rows = [_review("r1", "o1", "5", "2023-01-02 00:00:00", "2023-01-03 00:00:00")] * 3 + [
        _review("r2", "o2", "x", "2023-01-10 00:00:00", "2023-01-10 12:00:00"),
        _review("r3", "o3", "2", "2023-01-20 00:00:00", None),
        _review("r4", "o4", "4", "someday", "2023-02-01 00:00:00"),
    ]
    result = {r["review_month"]: r.asDict() for r in review_response_monthly(staging.stage_reviews(_raw(spark, "order_reviews", rows))).collect()}
    assert result[dt.date(2023, 1, 1)] == {"review_month": dt.date(2023, 1, 1), "reviews": 3, "scored_reviews": 2,
                                           "mean_score": 3.5, "answered_reviews": 2, "mean_answer_hours": 18.0}
    assert result[None] == {"review_month": None, "reviews": 1, "scored_reviews": 1, "mean_score": 4.0,
                            "answered_reviews": 1, "mean_answer_hours": None}
