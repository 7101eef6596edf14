"""Removal of repeated runs of lines, by a suffix array over line ids.

A run counts if it has ``MIN_LINES`` lines, or fewer that hold ``MIN_WORDS`` words:
short lines repeat by chance, long paragraphs don't.

A line's id is a hash of it.  Suffixes (the lines from one on to the end of
their document) are ranked by a growing prefix: those equal in their first
``n`` lines share a rank, and the ranks at a line and at the next one give the
rank for ``n + 1``.  Suffixes without an equal partner leave at once, so
later rounds handle repeated lines only.  Suffixes that share a rank after a
run that counts form an interval of the array with that common prefix.
Each interval keeps its first copy; the lines of all others are deleted, save
those that overlap the first one.
Overlapping deletions join up to maximal repeated runs.

Only DataFrame operations are used.  Ranks are counted with a combine in each
task before the shuffle, so that a line in a third of all documents is no
burden to one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.llm.columns import row_id, unused_name
from bazaar.session import ensure_checkpoint_dir

MIN_LINES = 3
MIN_WORDS = 50
#: A word; in scripts written without spaces, each character counts.
#: Most characters lie in the range named first, which spares them the slower test of scripts.
WORD = r"[!-\u0DFF[^\s\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}]]+|[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}]"
#: A line break before a line with a visible character: blank lines go with the line above.
BREAK = r"\n(?=[^\n]*\S)"


def repeated_starts(spark: SparkSession, docs: DataFrame, min_lines: int = MIN_LINES, min_words: int = MIN_WORDS) -> DataFrame:
    """``id``, ``digest``, ``line`` and ``size`` (in lines) of runs that repeat earlier ones.

    Runs have ``min_lines`` lines, or fewer with ``min_words`` words or more.
    Documents are ordered by id, and rows of one id by a hash of their text.
    """
    ensure_checkpoint_dir(spark)
    lines = docs.select(row_id().alias("id"), F.xxhash64("text").alias("digest"), F.posexplode(F.split("text", BREAK)).alias("line", "text"))
    words = F.regexp_count("text", F.lit(WORD))
    ranked = lines.where(r"text rlike '\\S'").select("id", "digest", "line", F.xxhash64(F.rtrim("text")).alias("rank"), words.alias("own"), words.alias("words"))
    place = F.struct("id", "digest", "line")
    found = []
    for size in range(1, min_lines + 1):
        ranked = ranked.checkpoint()
        # equal runs have equally many words, so short ones can leave before they are compared
        counting = ranked if size == min_lines else ranked.where(F.col("words") >= min_words)
        # within one text a copy begins where the first one has ended, so that the first stays whole
        within = F.struct("id", "digest") == F.struct("first.id", "first.digest")
        later = _tied(counting, place).where((place > F.col("first")) & ~(within & (F.col("line") < F.col("first.line") + size)))
        found.append(later.select("id", "digest", "line", F.lit(size).alias("size")))
        following = F.expr("max(struct(rank, words)) over (partition by id, digest order by line range between 1 following and 1 following)")
        ranked = _tied(ranked, place).select("id", "digest", "line", "rank", "own", following.alias("next")).where("next is not null")
        ranked = ranked.selectExpr("id", "digest", "line", "xxhash64(rank, next.rank) as rank", "own", "own + next.words as words")
    return reduce(DataFrame.union, found)


def _tied(ranked: DataFrame, place: Column) -> DataFrame:
    """The rows whose rank others have too, with the ``first`` place of each rank."""
    shared = ranked.groupBy("rank").agg(F.count("*").alias("copies"), F.min(place).alias("first")).where("copies > 1")
    return ranked.join(shared.select("rank", "first"), "rank")


def remove_repeated_runs(spark: SparkSession, docs: DataFrame, min_lines: int = MIN_LINES, min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` without later copies of repeated runs of ``min_lines`` lines or ``min_words`` words or more.

    Adds ``n_lines`` and ``n_removed_lines`` (blank lines count with the line
    above); columns of these names are replaced.  A null or empty text stays.
    Rows equal in id and text are one document: they are treated alike.
    """
    docs = docs.drop("n_lines", "n_removed_lines")
    id_, digest, starts = (unused_name(docs, x) for x in ("id_", "digest_", "starts_"))
    found = repeated_starts(spark, docs, min_lines, min_words).groupBy("id", "digest").agg(F.collect_set(F.struct("line", "size")).alias("starts"))
    found = found.select(F.col("id").alias(id_), F.col("digest").alias(digest), F.col("starts").alias(starts))
    joined = docs.withColumns({id_: row_id(), digest: F.xxhash64("text")}).join(found, [id_, digest], "left")
    removed = unused_name(docs, "removed_")
    joined = joined.withColumn(removed, F.expr(f"array_distinct(flatten(transform({starts}, s -> sequence(s.line, s.line + s.size - 1))))"))
    # only texts that lose lines are split; what stays lies between neighbouring cuts
    kept = F.expr(
        f"transform(array(struct(split(text, r'{BREAK}') as lines, array_sort({removed}) as gone)), x ->"
        f" transform(array(concat(array(-1), x.gone, array(size(x.lines)))), cuts -> array_join(flatten(transform("
        f"sequence(1, size(cuts) - 1), i -> slice(x.lines, cuts[i - 1] + 2, cuts[i] - cuts[i - 1] - 1))), '\n'))[0])[0]"
    )
    counted = joined.withColumns({
        "text": F.when(F.col(starts).isNull(), F.col("text")).otherwise(kept),
        "n_lines": F.when(F.col("text").isNull(), 0).otherwise(F.size(F.split("text", BREAK))).cast("long"),
        "n_removed_lines": F.when(F.col(removed).isNull(), 0).otherwise(F.size(removed)).cast("long"),
    })
    return counted.select(*[F.col(f"`{c}`") for c in docs.columns], "n_lines", "n_removed_lines")
