"""Words of many texts at once, as numpy arrays over their UTF-8 bytes."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

WHITE_SPACE = bytes([0x20, *range(0x09, 0x0E)])
#: Bytes from which on a span is hashed on its own.
LONG_SPAN = 256


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a text column, and where each row starts (one bound more than rows); null is empty."""
    column = pc.fill_null(column, "" if not pa.types.is_binary(column.type) else b"").cast(pa.large_binary())
    bounds = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    whole = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return whole[bounds[0] : bounds[-1]], bounds - bounds[0]


def byte_set(inside) -> np.ndarray:
    """A table of 256 flags, set for the given byte values."""
    table = np.zeros(256, bool)
    table[list(inside)] = True
    return table


NOT_SPACE = ~byte_set(WHITE_SPACE)
LOWER_CASE = np.arange(256, dtype=np.uint8)
LOWER_CASE[65:91] += 32


def word_bounds(data: np.ndarray, bounds: np.ndarray, member: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the longest runs of ``member`` bytes that stay within a row."""
    inside = member[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    starts, ends = bounds[:-1], bounds[1:] - 1
    starts, ends = starts[starts < len(data)], ends[ends >= 0]
    first[starts], last[ends] = inside[starts], inside[ends]
    return np.flatnonzero(first), np.flatnonzero(last) + 1


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly, one to one."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of each span.

    Spans are taken eight bytes at a time, each step mixing the next eight into
    the hash; those of over ``LONG_SPAN`` bytes, of which there are few, are hashed
    one by one.
    """
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    eights = np.ndarray(len(data) + 1, "<u8", padded.data, strides=(1,))
    left = ends - starts
    hashes = mix(left.astype(np.uint64))
    at = np.flatnonzero(left <= LONG_SPAN)
    places, left = starts[at], left[at]
    while len(at):
        short = (8 * np.maximum(8 - left, 0)).astype(np.uint64)
        taken = (eights[places] << np.minimum(short, np.uint64(63))) * (left > 0)
        hashes[at] = mix((hashes[at] ^ taken) * np.uint64(0x9E3779B97F4A7C15))
        more = np.flatnonzero(left > 8)
        at, places, left = at[more], places[more] + 8, left[more] - 8
    for i in np.flatnonzero(ends - starts > LONG_SPAN).tolist():
        hashes[i] = xxhash.xxh3_64_intdigest(data[starts[i] : ends[i]].tobytes())
    return hashes


def run_hashes(hashes: np.ndarray, length: int, at: np.ndarray | None = None) -> np.ndarray:
    """A hash of ``length`` hashes in a row, from each place that so many follow or from the places ``at``."""
    count = max(0, len(hashes) - length + 1) if at is None else len(at)
    total = np.zeros(count, np.uint64)
    for step in range(length):
        total = total * np.uint64(0xD6E8FEB86659FD93) + (hashes[step : step + count] if at is None else hashes[at + step])
    return mix(total)


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` values in a row."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = np.minimum(values[: len(values) - step], values[step:]) if len(values) > step else values[:0]
        done += step
    return values


def window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """Flags of the values that are the least of some ``width`` in a row (all of equal ones)."""
    if len(values) < width:
        return np.ones(len(values), bool)
    least = sliding_min(values, width)
    padded = np.concatenate([np.full(width - 1, least[0]), least, np.full(width - 1, least[-1])])
    return ~sliding_min(~padded, width)[: len(values)] == values


def covered(length: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Flags of the places that at least one span holds."""
    change = np.bincount(starts, minlength=length + 1) - np.bincount(ends, minlength=length + 1)
    return np.cumsum(change)[:length] > 0


def row_sums(flags: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """The sum of ``flags`` from each first place to the next one."""
    sums = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
    return np.diff(sums[firsts])


ASCII = byte_set(range(128))
LETTER = byte_set([*range(65, 91), *range(97, 123)])
#: First bytes of accented Latin letters; second bytes 97 and B7 may be signs.
LATIN = byte_set(range(0xC3, 0xC9))


def letter_ends(data: np.ndarray) -> np.ndarray:
    """For each byte but the first: whether it is an ASCII character, no letter, right after a Latin letter."""
    before, here = data[:-1], data[1:]
    letter = LETTER[before]
    letter[1:] |= LATIN[data[:-2]] & (before[1:] >= 0x80) & (before[1:] != 0x97) & (before[1:] != 0xB7)
    return letter & (ASCII & ~LETTER)[here]


class WordIds:
    """Ids of texts, put together from those of their words; each word is worked out once.

    A subclass says where words start and learns new ones.  At most ``kept``
    words are held; then all are forgotten.
    """

    def __init__(self, kept: int):
        self.kept = kept
        self.words: dict[int, bytes] = {}

    def word_starts(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        raise NotImplementedError

    def learn(self, new: dict[int, str]) -> None:
        """Add the ids of new words, by hash, to ``words`` as 32-bit integers."""
        raise NotImplementedError

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, and how many each has."""
        data, bounds = text_bytes(texts)
        starts = self.word_starts(data, bounds)
        ends = np.append(starts[1:], len(data))
        hashes, first, word = np.unique(span_hashes(data, starts, ends), return_index=True, return_inverse=True)
        hashes = hashes.tolist()
        if len(self.words) > self.kept:
            self.words.clear()
        new = [i for i, known in enumerate(map(self.words.__contains__, hashes)) if not known]
        self.learn({hashes[i]: data[starts[first[i]] : ends[first[i]]].tobytes().decode() for i in new})
        found = [self.words[x] for x in hashes]
        sizes = np.fromiter(map(len, found), np.int64, len(found)) // 4
        places, known = np.cumsum(sizes) - sizes, np.frombuffer(b"".join(found), np.uint32)
        sizes = sizes[word]
        after = np.concatenate([[0], np.cumsum(sizes)])
        ids = known[np.repeat(places[word] - after[:-1], sizes) + np.arange(after[-1])]
        return ids, np.diff(after[np.searchsorted(starts, bounds)])
