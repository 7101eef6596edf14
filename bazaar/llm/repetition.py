"""Quality rules on word counts, symbols, repeated lines and repeated passages.

Repeated passages come from a suffix array over the words of each text.  The
array is built by prefix doubling: suffixes are ranked by their first word,
then by two, four and more, and only those that still tie are ranked again.
The ranks of all levels give the longest common prefix of neighbours.  Each
common prefix of ``min_repeat`` words or more is a maximal repeat; a text is
rejected if these cover too large a part of it, or if one of them is too long.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaar.llm.columns import annotate, keep_where
from bazaar.llm.word_arrays import (
    NOT_SPACE,
    WHITE_SPACE,
    byte_set,
    covered,
    row_sums,
    span_hashes,
    text_bytes,
    word_bounds,
)

SYMBOLS = byte_set(b"#*$%&|<>")
MEASURES = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,"
    " n_covered_words long, longest_repeat long"
)


@dataclass(frozen=True)
class Limits:
    """What a text may have at most, and how many words it needs."""

    min_words: int = 50
    repeat_words_percent: int = 50
    min_repeat: int = 10
    covered_percent: int = 20
    longest_repeat: int = 100


def longest_repeats(words: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """For each word, how many words from it on also follow at another place of its row."""
    size = len(words)
    order = np.lexsort((words, rows))
    changed = np.ones(size, bool)
    changed[1:] = (np.diff(words[order]) != 0) | (np.diff(rows[order]) != 0)
    rank = np.empty(size + 1, np.int64)
    rank[order], rank[size] = np.maximum.accumulate(np.where(changed, np.arange(size), 0)), -1
    levels, step = [rank], 1
    tied = order[~(changed & np.append(changed[1:], True))]
    suffixes = np.arange(size)
    suffixes[:] = order
    while len(tied):
        following = rank[np.minimum(tied + step, size)]
        again = np.lexsort((following, rank[tied]))
        tied, following = tied[again], following[again]
        old = rank[tied]
        new_group = np.append(True, np.diff(old) != 0)
        first = np.maximum.accumulate(np.where(new_group, np.arange(len(tied)), 0))
        suffixes[old + np.arange(len(tied)) - first] = tied
        changed = new_group | np.append(True, np.diff(following) != 0)
        start = np.maximum.accumulate(np.where(changed, np.arange(len(tied)), 0))
        rank = rank.copy()
        rank[tied] = old + start - first
        tied = tied[~(changed & np.append(changed[1:], True))]
        levels.append(rank)
        step *= 2
    left, right = suffixes[:-1].copy(), suffixes[1:].copy()
    common = np.zeros(max(0, size - 1), np.int64)
    for power in range(len(levels) - 1, -1, -1):
        same = levels[power][left] == levels[power][right]
        same &= (left < size) & (right < size)
        common[same] += 1 << power
        left[same] = np.minimum(left[same] + (1 << power), size)
        right[same] = np.minimum(right[same] + (1 << power), size)
    longest = np.zeros(size, np.int64)
    if size > 1:
        longest[suffixes[:-1]] = common
        longest[suffixes[1:]] = np.maximum(longest[suffixes[1:]], common)
    return longest


def measure(min_repeat: int, piece: pa.RecordBatch) -> dict[str, list]:
    data, bounds = text_bytes(piece.column("text"))
    starts, ends = word_bounds(data, bounds, NOT_SPACE)
    firsts = np.searchsorted(starts, bounds)
    rows = np.repeat(np.arange(len(piece)), np.diff(firsts))
    characters = (data & 0xC0) != 0x80
    longest = longest_repeats(span_hashes(data, starts, ends).view(np.int64), rows)
    repeated = {}
    for length in (3, min_repeat):
        at = np.flatnonzero(longest >= length)
        repeated[length] = covered(len(starts), at, at + (3 if length == 3 else longest[at]))
    most = np.zeros(len(piece), np.int64)
    np.maximum.at(most, rows, longest)
    return {
        "n_words": np.diff(firsts).tolist(),
        "word_chars": row_sums(characters & NOT_SPACE[data], bounds).tolist(),
        "n_symbols": row_sums(SYMBOLS[data], bounds).tolist(),
        "n_dup_lines": [repeated_lines(data[a:b].tobytes()) for a, b in zip(bounds[:-1], bounds[1:], strict=True)],
        "n_repeat_words": row_sums(repeated[3], firsts).tolist(),
        "n_covered_words": row_sums(repeated[min_repeat], firsts).tolist(),
        "longest_repeat": most.tolist(),
    }


def repeated_lines(text: bytes) -> int:
    """Lines with a word that are equal to an earlier line."""
    lines = [line for line in text.split(b"\n") if line.strip(WHITE_SPACE)]
    return len(lines) - len(set(lines))


def judge(docs: DataFrame, limits: Limits = Limits()) -> DataFrame:
    """``docs`` with the measures of each text, ``base_failed`` and ``kept``.

    ``base_failed``: fewer than ``min_words`` words, or over
    ``repeat_words_percent`` of them in three-word runs found twice or more.
    ``kept``: not so, and repeats of ``min_repeat`` words or more cover at most
    ``covered_percent`` of the words and none is over ``longest_repeat`` words.
    A null text has no words and fails.  Columns of these names are replaced.
    """
    base = (F.col("n_words") < limits.min_words) | (
        100 * F.col("n_repeat_words") > limits.repeat_words_percent * F.col("n_words")
    )
    passed = (100 * F.col("n_covered_words") <= limits.covered_percent * F.col("n_words")) & (
        F.col("longest_repeat") <= limits.longest_repeat
    )
    measured = annotate(docs.drop("base_failed", "kept"), MEASURES, partial(measure, limits.min_repeat))
    return measured.withColumn("base_failed", base).withColumn("kept", ~F.col("base_failed") & passed)


def good_documents(docs: DataFrame, limits: Limits = Limits()) -> DataFrame:
    """The documents that pass every rule, with the columns of ``docs``."""
    return keep_where(docs, lambda rows: judge(rows, limits), "kept")
