"""Words that go with good and bad reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaar.operators.staging import STAGE_REVIEWS_SQL


def review_words(reviews: DataFrame) -> DataFrame:
    """Per word: the reviews that hold it, their mean score, and the mean score of those that lack it.

    Counts reviews with a message and a readable score, each pair of order and
    review once.  A word is a longest run of letters, in lower case.  The reviews
    that lack a word are never looked at: their scores are what is left of the
    total.
    """
    scored = reviews.where(F.col("review_comment_message").isNotNull() & F.col("review_score").isNotNull())
    once = scored.groupBy("order_id", "review_id").agg(F.min(F.struct("review_comment_message", "review_score")).alias("review")).select("review.*")
    runs = F.regexp_extract_all("review_comment_message", F.lit(r"(\p{L}+)"))
    words = once.select(F.explode(F.array_distinct(F.transform(runs, F.lower))).alias("word"), "review_score")
    found = words.groupBy("word").agg(F.count(F.lit(1)).alias("reviews"), F.sum("review_score").alias("scores"))
    all_reviews, all_scores = once.agg(F.count(F.lit(1))).scalar(), once.agg(F.sum("review_score")).scalar()
    others = all_reviews - F.col("reviews")
    return found.select(
        "word",
        "reviews",
        (F.col("scores") / F.col("reviews")).alias("average_score"),
        F.when(others > 0, (all_scores - F.col("scores")) / others).alias("average_score_without"),
    )


# The same result as a DuckDB statement (tests compare the two)

REVIEW_WORDS_SQL = f"""
WITH scored AS ({STAGE_REVIEWS_SQL})
, once AS (SELECT review_comment_message AS message, review_score AS score FROM scored
  WHERE review_comment_message IS NOT NULL AND review_score IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY order_id, review_id ORDER BY review_comment_message, review_score) = 1)
, words AS (SELECT unnest(list_distinct(list_transform(regexp_extract_all(message, '\\p{{L}}+'), lambda w: lower(w)))) AS word, score FROM once)
SELECT word, count(*) AS reviews, CAST(sum(score) AS DOUBLE) / count(*) AS average_score,
  CASE WHEN (SELECT count(*) FROM once) > count(*) THEN CAST((SELECT sum(score) FROM once) - sum(score) AS DOUBLE)
    / ((SELECT count(*) FROM once) - count(*)) END AS average_score_without
FROM words GROUP BY 1
"""
